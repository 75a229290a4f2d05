"""Jobs that read input, quarantine invalid records and write results to storage."""
