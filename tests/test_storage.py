"""Test incremental batch tables, shared scratch storage and CSV round trips."""

import csv
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallyfit.errors import TallyfitError
from tallyfit.operators.integer_sums import add_sums
from tallyfit.plans import artists, exploration
from tallyfit.session import session_settings
from tallyfit.sources.batch_table import BatchTable
from tallyfit.sources.csv_files import read_csv, read_numeric_csv, write_csv
from tallyfit.sources.csv_records import split_records
from tallyfit.sources.folders import Folder
from tallyfit.sources.scratch import new_scratch_path, get_shared_folder
from tallyfit.sources.tables import read_table
from tests.support import assert_rows, collect_rows, get_sample_data_dir, table

COUNT_SCHEMA = "key bigint, n bigint"
SMALL_SPLITS_CONF = {
    "spark.sql.files.maxPartitionBytes": "300",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
}
# Synthetic strings that exercise CSV parsing edge cases.
EDGE_CASE_TEXTS = [
    'say "hi", twice',
    "a\nb\r\nc\rd",
    " padded\t",
    "ends in \\",
    '\\"',
    "#",
    "null",
    "\x00",
    "😀",
    None,
]
CATALOG_QUERIES = [
    artists.most_played_artist,
    artists.most_frequent_tag,
    artists.top_ten_tags,
    artists.top_artists_by_top_tags,
    artists.most_tagged_artists,
    exploration.artist_pages,
]


@pytest.fixture
def open_counts(spark, tmp_path):
    return partial(
        BatchTable,
        spark,
        str(tmp_path),
        COUNT_SCHEMA,
        combine=partial(add_sums, keys=["key"]),
    )


def test_batch_merge_is_idempotent_across_runs(spark, open_counts):
    assert_rows(open_counts().read(), [])
    for batch_name in ("a", "b", "a", "c", "b"):
        open_counts().merge(table(spark, COUNT_SCHEMA, (1, 10), (None, 1)), batch_name)
    assert_rows(open_counts().read(), [(1, 30), (None, 3)])
    assert_rows(
        open_counts().read(keys=table(spark, "key bigint", (None,))), [(None, 3)]
    )


def test_failed_batch_leaves_table_readable_and_can_be_retried(spark, open_counts):
    open_counts().merge(table(spark, COUNT_SCHEMA, (1, 10)), "first")
    batch_df = spark.range(8).select(
        F.lit(1).alias("key"), F.when(F.col("id") < 7, 1).alias("n")
    )
    with pytest.raises(PySparkException, match="stopped"):
        open_counts().merge(
            batch_df.withColumn("n", F.coalesce("n", F.raise_error(F.lit("stopped")))),
            "second",
        )
    assert_rows(open_counts().read(), [(1, 10)])
    open_counts().merge(batch_df, "second")
    assert_rows(open_counts().read(), [(1, 17)])


def test_compaction_is_deferred_until_batches_reach_size_threshold(spark, open_counts):
    counts_table = open_counts()
    large_df = spark.range(20_000).select(
        F.xxhash64("id").alias("key"), F.lit(1).alias("n")
    )
    counts_table.merge(large_df, "large")
    (snapshot,) = counts_table.current_folders()
    for batch_name in ("small-1", "small-2"):
        counts_table.merge(table(spark, COUNT_SCHEMA, (1, 1)), batch_name)
    counts_table.merge(large_df, "large-again")
    uncompacted = counts_table.current_folders()
    assert uncompacted[0] == snapshot and len(uncompacted) == 4

    counts_table.merge(table(spark, COUNT_SCHEMA, (1, 1)), "small-3")
    assert len(counts_table.current_folders()) == 1
    assert counts_table.superseded_folders() == uncompacted and all(
        Path(folder).exists() for folder in uncompacted
    )
    assert_rows(counts_table.read().groupBy("n").count(), [(2, 20_000), (3, 1)])


def test_rejects_path_traversal_in_batch_name(spark, open_counts):
    with pytest.raises(ValueError, match="batch name"):
        open_counts().merge(table(spark, COUNT_SCHEMA), "../elsewhere")


def test_scratch_paths_are_unique_and_under_shared_folder(spark):
    first_path = new_scratch_path(spark, "test")
    second_path = new_scratch_path(spark, "test")
    assert first_path != second_path
    assert first_path.startswith(
        spark.conf.get("spark.checkpoint.dir", None) or get_shared_folder(spark)
    )


def test_rejects_cluster_without_shared_folder():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(TallyfitError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)


def test_csv_round_trip_preserves_text(spark, tmp_path):
    rows = list(enumerate(EDGE_CASE_TEXTS))
    write_csv(table(spark, "id int, text string", *rows), str(tmp_path / "csv"))
    assert_rows(read_csv(spark, str(tmp_path / "csv")), rows)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_multiline_csv_returns_same_rows_when_split_across_tasks(
    spark, tmp_path, line_end
):
    texts = [*EDGE_CASE_TEXTS, "long\n" * 200, '"\n"', "text"] * 5
    with open(tmp_path / "in.csv", "w", newline="") as file:
        csv.writer(file, lineterminator=line_end).writerows(
            [("id", "text"), *enumerate(texts), ()]
        )
    unsplit_df = read_csv(spark, str(tmp_path / "in.csv"))
    with session_settings(spark, SMALL_SPLITS_CONF):
        assert (
            split_records(spark, str(tmp_path / "in.csv")).rdd.getNumPartitions() > 10
        )
        split_df = read_csv(spark, str(tmp_path / "in.csv"))
    assert split_df.dtypes == unsplit_df.dtypes == [("id", "int"), ("text", "string")]
    assert_rows(split_df, enumerate(texts))
    assert_rows(unsplit_df, enumerate(texts))


def test_unmatched_quote_does_not_drop_records(spark, tmp_path):
    rows = [(i, 'a 5" nail' if i == 3 else "plain") for i in range(100)]
    (tmp_path / "in.csv").write_text(
        "id,text\n" + "".join(f"{i},{text}\n" for i, text in rows)
    )
    with session_settings(spark, SMALL_SPLITS_CONF):
        assert_rows(read_csv(spark, str(tmp_path / "in.csv")), rows)


@pytest.mark.parametrize("query", CATALOG_QUERIES)
def test_catalog_query_matches_on_partitioned_and_unpartitioned_tables(
    spark, tmp_path, query
):
    unpartitioned_dir = get_sample_data_dir("sf0.001")
    artists_df = read_table(spark, unpartitioned_dir, "artists").withColumn(
        "shard", F.pmod("artist_id", F.lit(3))
    )
    artists_df.filter("shard = 0").write.partitionBy("shard").parquet(
        f"{tmp_path}/artists.parquet"
    )
    query(spark, str(tmp_path)).collect()
    artists_df.filter("shard > 0").write.partitionBy("shard").parquet(
        f"{tmp_path}/artists.parquet", mode="append"
    )
    expected = collect_rows(query(spark, unpartitioned_dir))
    assert any(expected[0])
    assert_rows(query(spark, str(tmp_path)).drop("shard"), expected)


def test_key_lookup_on_sorted_table_avoids_full_scan(spark, open_counts):
    counts_table = open_counts(ordered_by="key")
    counts_table.merge(
        spark.range(100_000)
        .repartition(4)
        .select(F.col("id").alias("key"), F.lit(1).alias("n")),
        "large",
    )
    counts_table.merge(table(spark, COUNT_SCHEMA, (77_777, 1), (None, 5)), "small")
    result_df = counts_table.read(keys=table(spark, "key bigint", (77_777,), (None,)))
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert set(result_df.collect()) == {(77_777, 2), (None, 5)}
    scan = result_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 0 < scan.metrics().apply("numOutputRows").value() < 2000


def test_marker_listing_is_cached_until_another_instance_writes(
    spark, open_counts, monkeypatch
):
    writer = open_counts()
    reader = open_counts()
    listed_paths = []
    original_names = Folder.names
    assert_rows(reader.read(), [])
    monkeypatch.setattr(
        Folder,
        "names",
        lambda folder: listed_paths.append(folder.path) or original_names(folder),
    )
    for batch_name in "abc":
        writer.merge(table(spark, COUNT_SCHEMA, (1, 1)), batch_name)
    assert len(listed_paths) == 1
    assert_rows(reader.read(), [(1, 3)])


def test_numeric_csv_without_key_assigns_row_ids_in_file_order(spark, tmp_path):
    (tmp_path / "b.csv").write_text("x.1,y\n5,6\n7,oops\n")
    (tmp_path / "a.csv").write_text("x.1,y\n3,4\n1,\n")
    expected = [
        (0, 3.0, 4.0, None),
        (1, 1.0, None, None),
        (2, 5.0, 6.0, None),
        (3, 7.0, None, "7,oops"),
    ]
    assert_rows(read_numeric_csv(spark, str(tmp_path)), expected)
