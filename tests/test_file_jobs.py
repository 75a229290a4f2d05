"""Test the files that jobs write in addition to their results. All records, including malformed ones, are synthetic."""

import gzip
import hashlib
from pathlib import Path
from urllib.parse import urlparse

import pytest

from tallyfit.cli import main
from tallyfit.errors import OutputExistsError, SchemaError
from tallyfit.jobs.artist_catalog import RAW_SCHEMA, load_artist_catalog
from tallyfit.jobs.column_moments import column_moments
from tallyfit.jobs.listing_ingest import ListingIngest
from tallyfit.jobs.score_export import export_scores
from tallyfit.plans.artists import artist_play_chart
from tallyfit.plans.listing_files import price_reader_reconcile, price_variance_job
from tallyfit.plans.prices import feed_price_variance, price_moments_rollup
from tallyfit.plans.streams import stream_price_moments
from tallyfit.session import session_settings
from tallyfit.sources.state_files import MEAN_STATE
from tests.support import (
    assert_rows,
    read_lines_in_file_order,
    read_rows_in_file_order,
    get_sample_data_dir,
    table,
)

DIRTY_CSV = """id,name,price,nights
1,plain,100,2
2,"comma, inside",200,3
3,"line
break",300,1
4,empty,,5
50,9
id,name,price,nights
6,wordy,ask,1
6,wordy,ask,1
"""


@pytest.fixture
def exports(tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "first.csv").write_text(DIRTY_CSV)
    (tmp_path / "in" / "other.csv").write_text("id,rate\n1,999\n")
    return str(tmp_path / "in")


def test_column_moments_writes_one_result_line_and_quarantines_rejects(
    spark, exports, tmp_path
):
    assert_rows(
        column_moments(spark, exports, "price", str(tmp_path / "out")),
        [(200.0, 20_000 / 3, 3)],
    )
    assert read_lines_in_file_order(tmp_path / "out" / "result") == [
        f"200.0 {20_000 / 3} 3"
    ]
    rejected = sorted(
        (Path(file).name, *rest)
        for file, *rest in read_rows_in_file_order(tmp_path / "out" / "quarantine")
    )
    assert rejected == [
        ("first.csv", "6,wordy,ask,1", "rejected", 2),
        ("other.csv", "id,rate", "no_column", 1),
    ]


@pytest.mark.parametrize("split_bytes", ["7", "128m"])
def test_column_moments_handles_non_utf8_bytes_crlf_and_gzip(
    spark, tmp_path, split_bytes
):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "latin.csv").write_bytes(b"id,name,price\n2,Mir\xf3,5")
    (tmp_path / "in" / "crlf.csv").write_bytes(b"id,price\r\n1,100\r\n2,200\r\n")
    (tmp_path / "in" / "packed.csv.gz").write_bytes(
        gzip.compress(b"id,price\r\n3,95\r\n")
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        state = column_moments(
            spark, str(tmp_path / "in"), "price", str(tmp_path / "out"), MEAN_STATE
        )
    assert_rows(state, [(100.0, 4)])


def test_all_variance_queries_agree_on_large_prices(spark, tmp_path):
    prices = [2**60, 2**60 + 50, 2**60 + 100]
    variance = pytest.approx(5000 / 3)
    lines = [
        (1, i, line)
        for i, line in enumerate(["id,price", *(f"1,{price}" for price in prices)])
    ]
    updates = [(i, 1, "Port", "Quay", price) for i, price in enumerate(prices)]
    table(spark, "file_id long, line_id long, line string", *lines).write.parquet(
        f"{tmp_path}/listing_lines.parquet"
    )
    feed = table(
        spark,
        "update_id long, host_id long, district string, neighbourhood string, price long",
        *updates,
    )
    feed.write.parquet(f"{tmp_path}/listing_updates.parquet")

    for query in (
        price_variance_job,
        feed_price_variance,
        price_moments_rollup,
        stream_price_moments,
    ):
        assert query(spark, str(tmp_path)).first().var_price == variance
    assert (
        price_reader_reconcile(spark, str(tmp_path))
        .select("loose_var", "strict_var")
        .first()
        == (variance,) * 2
    )


def test_column_missing_from_all_files_returns_empty_state(spark, exports, tmp_path):
    assert_rows(
        column_moments(spark, exports, "fee", str(tmp_path / "out"), MEAN_STATE),
        [(None, 0)],
    )
    assert read_lines_in_file_order(tmp_path / "out" / "result") == ["null 0"]


def test_existing_output_is_rejected_before_reading_input(spark, exports):
    with pytest.raises(OutputExistsError):
        column_moments(spark, "nowhere", "price", output_folder=exports)


def test_cli_merges_states_from_separate_runs(spark, exports, tmp_path):
    for column in ("price", "rate"):
        main(["column-moments", exports, column, str(tmp_path / column), "--mean-only"])
    main(
        [
            "merge-states",
            f"{tmp_path}/price/result",
            f"{tmp_path}/rate/result",
            f"{tmp_path}/all",
            "--mean-only",
        ]
    )
    assert read_lines_in_file_order(tmp_path / "all") == ["399.75 4"]


def test_cli_runs_builtin_queries_and_rejects_unknown_names(spark, tmp_path, capsys):
    main(
        [
            "query",
            "artists.top_ten_tags",
            get_sample_data_dir("sf0.001"),
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert [row[0] for row in read_rows_in_file_order(tmp_path / "out")] == list(
        range(1, 11)
    )
    with pytest.raises(SystemExit):
        main(["query", "artists.unknown", "anywhere"])
    assert "invalid choice: 'artists.unknown'" in capsys.readouterr().err


def test_ingest_loads_or_quarantines_every_record_and_is_idempotent(spark, tmp_path):
    raw_lines = [
        *DIRTY_CSV.splitlines(),
        "x,a,1,1",
        '7,a"b"c,1,1',
        '8,"a',
        'b",1',
        '9,"open,1,1',
        "10,lost,1,1",
    ]
    df = table(
        spark,
        "line_id bigint, file_id bigint, line string",
        *[(i, 1, line) for i, line in enumerate(raw_lines)],
    )
    for _ in range(2):
        ingest = ListingIngest(spark, str(tmp_path))
        ingest.load(df)

    valid_rows = [
        (1, "plain", 100),
        (2, "comma, inside", 200),
        (3, "line\nbreak", 300),
        (5, "empty", None),
    ]
    assert_rows(ingest.listings().select("line_id", "title", "price"), valid_rows)
    line_ids_by_reason = {
        "wrong_field_count": [6, 12, 13],
        "repeated_header": [7],
        "bad_price": [8, 9],
        "bad_id": [10],
        "stray_quote": [11],
        "unclosed_quote": [14, 15],
    }
    expected = [
        (1, i, reason, raw_lines[i])
        for reason, line_ids in line_ids_by_reason.items()
        for i in line_ids
    ]
    assert_rows(ingest.quarantined().drop("record_id"), expected)


def test_catalog_load_overwrites_table_and_removes_duplicates(spark, tmp_path):
    raw_df = table(
        spark,
        RAW_SCHEMA,
        (1, "", "12k", "B; a;b; "),
        (1, "", "12k", "B; a;b; "),
        (2, "Ash", " 7 ", None),
    )
    load_artist_catalog(raw_df.filter("artist_id = 2"), "loaded_artists", str(tmp_path))
    load_artist_catalog(raw_df, "loaded_artists", str(tmp_path))
    expected = [(1, None, None, "malformed", ["b", "a"]), (2, "Ash", 7, "ok", [])]
    assert_rows(spark.sql("SELECT * FROM loaded_artists"), expected)


@pytest.mark.parametrize(
    "schema", ["artist_id bigint", RAW_SCHEMA.replace("bigint", "string")]
)
def test_catalog_load_rejects_schema_mismatch(spark, tmp_path, schema):
    with pytest.raises(SchemaError):
        load_artist_catalog(table(spark, schema), "refused_artists", str(tmp_path))


def test_chart_part_files_are_sorted_by_rank(spark):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        chart = artist_play_chart(spark, get_sample_data_dir("sf0.001"))
    part_files = chart.inputFiles()
    ranks = [
        row[1]
        for row in read_rows_in_file_order(Path(urlparse(part_files[0]).path).parent)
    ]
    assert len(part_files) > 1
    assert ranks == list(range(1, chart.count() + 1))


def test_scores_are_exported_per_scorer_in_row_order(spark, tmp_path):
    scores = table(
        spark,
        "score_id bigint, scorer string, row_id bigint, pred double, scored_at int",
        *[
            (1, "a", 20, 0.5, 2),
            (2, "a", 20, 9.9, 1),
            (3, "a", 3, 1.5, 1),
            (4, "b", 3, 2.5, 1),
        ],
        *[
            (5, "b", 99, 1.0, 1),
            (6, "b", None, 1.0, 1),
            (7, "b", 4, 1.0, 1),
            (8, "b", None, 1.0, 1),
        ],
    )
    labels = table(spark, "row_id bigint, label double", (3, 1.0), (4, None), (20, 2.0))
    assert export_scores(scores, labels, str(tmp_path / "out")).n_unlabelled == 3
    assert read_lines_in_file_order(tmp_path / "out" / "scorer=a") == [
        "true,pred",
        "1.0,1.5",
        "2.0,0.5",
    ]
    assert read_lines_in_file_order(tmp_path / "out" / "scorer=b") == [
        "true,pred",
        "1.0,2.5",
    ]


def test_exported_part_files_are_sorted_by_row_id(spark, tmp_path):
    df = spark.range(600).repartition(5)
    scores = df.selectExpr(
        "id score_id",
        "if(id & 1 = 0, 'a', '') scorer",
        "id row_id",
        "1D pred",
        "0 scored_at",
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        export_scores(
            scores,
            df.selectExpr("id row_id", "double(id) label"),
            str(tmp_path / "out"),
        )
    for name, first_row_id in [("a", 0), (hashlib.sha256(b"").hexdigest(), 1)]:
        lines = [
            line
            for line in read_lines_in_file_order(tmp_path / "out" / f"scorer={name}")
            if line != "true,pred"
        ]
        assert lines == [f"{row_id}.0,1.0" for row_id in range(first_row_id, 600, 2)]
    assert read_rows_in_file_order(tmp_path / "out" / "_names") == [
        ("", hashlib.sha256(b"").hexdigest())
    ]
