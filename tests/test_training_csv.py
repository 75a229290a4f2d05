"""Tests for converting a single CSV to a training CSV, where neither has a key column."""

import csv
from pathlib import Path

import pytest

from tallyfit.cli import main
from tallyfit.errors import TallyfitError
from tallyfit.jobs.training_csv import read_training_csv, write_training_csv
from tallyfit.session import session_settings
from tallyfit.sources.csv_files import read_csv_with_positions, write_single_csv
from tests.support import assert_rows, read_lines_in_file_order, table

COPIES = 20
# Synthetic (text, rating, counts) records. counts holds the term counts of "label" and "rating",
# or None if the record is not exported.
RECORDS = [
    ('Label, "rating" \r\n\n label', "5", (2, 1)),
    (None, None, None),
    ("label rating", None, None),
    ("Review", "Rating", None),
    ("!!!", "3", None),
    ("# label \\", "0", (1, 0)),
] * COPIES


@pytest.mark.parametrize("split_bytes", ["128m", "250"])
def test_exported_rows_map_to_source_records(spark, tmp_path, split_bytes):
    with open(tmp_path / "in.csv", "w", newline="") as file:
        csv.writer(file).writerows(
            [("REVIEW", "Rating"), (), *[record[:2] for record in RECORDS], ()]
        )
    expected_records, expected_rows = [], []
    for record_no, (text, rating, counts) in enumerate(RECORDS, 1):
        if counts:
            scores = [
                round(count / (doc_freq * COPIES), 7)
                for count, doc_freq in zip(counts, (3, 2))
            ]
            expected_rows.append(
                (len(expected_rows) + 1, record_no, scores, float(rating))
            )
        expected_records.append(
            (record_no, len(expected_rows) if counts else None, text, rating)
        )

    settings = {
        "spark.sql.files.maxPartitionBytes": split_bytes,
        "spark.sql.files.maxRecordsPerFile": "25",
    }
    with session_settings(spark, settings):
        records_df = write_training_csv(
            spark, str(tmp_path / "in.csv"), 2, str(tmp_path / "out")
        )
        exported_df = read_training_csv(spark, str(tmp_path / "out"))
    assert_rows(records_df, expected_records)
    assert_rows(exported_df, expected_rows)
    header, *lines = read_lines_in_file_order(tmp_path / "out" / "training")
    assert header == "label,rating,target_label"
    written_rows = [
        [float(cell) for cell in line.split(",")] for line in lines if line != header
    ]
    assert written_rows == [[*scores, label] for _, _, scores, label in expected_rows]


def test_writes_single_csv_in_key_order(spark, tmp_path):
    rows = [(2**40, 'say "hi",\r\nbye', 1), (-(2**63), " padded ", None), (0, None, 2)]
    folder = write_single_csv(
        table(spark, "id bigint, Text string, n int", *rows),
        "id",
        str(tmp_path / "csv"),
    )
    (part_file,) = Path(folder).glob("part-*")
    assert part_file.read_bytes() == b'Text,n\n padded ,\n,2\n"say ""hi"",\r\nbye",1\n'


def test_read_csv_with_positions_rejects_multiple_files(spark, tmp_path):
    for name in ("a.csv", "b.csv"):
        (tmp_path / name).write_text("Review,Rating\ngood,5\n")
    with pytest.raises(TallyfitError, match="single file"):
        read_csv_with_positions(spark, str(tmp_path))


def test_cli_accepts_custom_column_names(spark, tmp_path):
    (tmp_path / "in.csv").write_text(
        "stars,source,body\n4,web,good good\n2,app,not good\n"
    )
    main(
        [
            "training-csv",
            f"{tmp_path}/in.csv",
            f"{tmp_path}/out",
            "--text-column=body",
            "--label-column=stars",
        ]
    )
    header, *lines = read_lines_in_file_order(tmp_path / "out" / "training")
    assert header == "good,not,target_label"
    assert [line for line in lines if line != header] == ["1.0,0.0,4.0", "0.5,1.0,2.0"]
