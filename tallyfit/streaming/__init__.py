"""Structured Streaming jobs that update result tables incrementally and resume from checkpoints."""
