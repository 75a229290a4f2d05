"""Distributed row numbering and running totals that avoid moving a table or group into a single partition."""

import operator
from bisect import bisect_right
from collections import Counter
from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from tallyfit.errors import InvalidRowsError
from tallyfit.functions.numbers import numeric_array_literal
from tallyfit.operators.ranking import Order
from tallyfit.sources.scratch import checkpoint_dataframe

# Each block spans 2**16 consecutive keys, which bounds the number of rows in a window partition.
BLOCK_BITS = 16
HISTOGRAM_BITS = 12


def number_rows(
    df: DataFrame, order_by: Order, output_col: str, start: int = 1
) -> DataFrame:
    """Sort rows by a total order and assign consecutive row numbers. The result stays sorted.

    After a range-partitioned sort, each partition numbers its rows locally, offset by the row counts of
    the preceding partitions. The sorted rows are checkpointed because recomputing the sort could produce
    different range boundaries.
    """
    helper_cols = {
        "_part": F.spark_partition_id(),
        "_serial": F.monotonically_increasing_id(),
    }
    sorted_df = checkpoint_dataframe(df.orderBy(*order_by).withColumns(helper_cols))
    partition_stats = sorted(
        sorted_df.groupBy("_part").agg(F.count("*"), F.min("_serial")).collect()
    )

    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 0)
    for partition_id, n_rows, first_serial in partition_stats:
        offsets[partition_id] = start - first_serial
        start += n_rows
    row_number = (
        F.col("_serial") + numeric_array_literal(offsets, "bigint")[F.col("_part")]
    )
    return sorted_df.withColumn(output_col, row_number).drop(*helper_cols)


def add_preceding_aggregates(
    df: DataFrame,
    group_col: str,
    key: str,
    sum_exprs: Mapping[str, Column],
    max_exprs: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running sums and maxima over the preceding rows in each group (0 and null for the first row).

    ``key`` must be an integer column that is unique within each group, and ``group_col`` must be non-null.
    A window partitioned by group alone would process the whole group in one task. Instead, each window
    covers one block of keys and is combined with the preceding blocks' totals, computed the same way.
    """
    max_exprs = max_exprs or {}
    values_df = df.withColumns({**sum_exprs, **max_exprs})
    return _aggregate_preceding_by_block(
        values_df, group_col, key, list(sum_exprs), list(max_exprs)
    )


def _aggregate_preceding_by_block(
    df: DataFrame, group_col: str, key: str, sum_cols: list[str], max_cols: list[str]
) -> DataFrame:
    block_col = f"_block_of_{key}"
    df = df.withColumn(block_col, F.shiftright(F.col(key).cast("bigint"), BLOCK_BITS))
    agg_exprs = [
        *(F.sum(name).alias(name) for name in sum_cols),
        *(F.max(name).alias(name) for name in max_cols),
    ]
    block_totals_df = checkpoint_dataframe(
        df.groupBy(group_col, block_col).agg(*agg_exprs)
    )
    (block_span,) = block_totals_df.agg(F.max(block_col) - F.min(block_col)).first()
    if block_span is None or block_span < 2**BLOCK_BITS:
        prefix_df = _aggregate_preceding_in_window(
            block_totals_df, [group_col], block_col, sum_cols, max_cols
        )
    else:
        prefix_df = _aggregate_preceding_by_block(
            block_totals_df, group_col, block_col, sum_cols, max_cols
        )
    return (
        _aggregate_preceding_in_window(
            df, [group_col, block_col], key, sum_cols, max_cols
        )
        .join(
            prefix_df.select(
                group_col, block_col, F.struct(*sum_cols, *max_cols).alias("_carried")
            ),
            [group_col, block_col],
        )
        .withColumns({name: F.col(name) + F.col("_carried")[name] for name in sum_cols})
        .withColumns(
            {name: F.greatest(name, F.col("_carried")[name]) for name in max_cols}
        )
        .drop(block_col, "_carried")
    )


def _aggregate_preceding_in_window(
    df: DataFrame,
    partition_cols: list[str],
    key: str,
    sum_cols: list[str],
    max_cols: list[str],
) -> DataFrame:
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(key)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return df.withColumns(
        {name: F.coalesce(F.sum(name).over(window), F.lit(0)) for name in sum_cols}
        | {name: F.max(name).over(window) for name in max_cols}
    )


class _Search(NamedTuple):
    """Search state: the target key is at ``rank`` among the ``n_rows`` keys in ``[lowest, highest]``."""

    lowest: int
    highest: int
    rank: int
    n_rows: int

    def narrowed(self, histogram: list[tuple[int, int]], shift: int) -> "_Search":
        bins = [
            entry
            for entry in histogram
            if self.lowest >> shift <= entry[0] <= self.highest >> shift
        ]
        prefix_sums = [0, *accumulate(count for _, count in bins)]
        bin_index = bisect_right(prefix_sums, self.rank) - 1
        bin_start = bins[bin_index][0] << shift
        return _Search(
            bin_start,
            bin_start + (1 << shift) - 1,
            self.rank - prefix_sums[bin_index],
            bins[bin_index][1],
        )


class KeyIndex:
    """Look up exact integer keys by ascending rank without sorting the rows.

    One pass counts the rows in each block of 4096 keys. Histograms of those counts narrow each target key
    to a block, and a final pass finds it with the block range predicates pushed down to the scan.
    """

    def __init__(self, df: DataFrame, key: str):
        self._keys = df.select(
            F.col(key).cast("bigint").alias("key"), F.lit(1).alias("n")
        )
        block_start = F.shiftleft(
            F.shiftright("key", HISTOGRAM_BITS), HISTOGRAM_BITS
        ).alias("key")
        blocks_df = self._keys.groupBy(block_start).agg(F.count("key").alias("n"))
        observation = Observation()
        metrics = F.sum("n"), F.count("key"), F.min("key"), F.max("key")
        self._blocks = checkpoint_dataframe(blocks_df.observe(observation, *metrics))
        n_rows, self._n_blocks, self._lowest, self._highest = observation.get.values()
        self.n_rows: int = n_rows or 0

    def keys_at(self, ranks: Sequence[int]) -> list[int]:
        """Return the keys at the given zero-based ranks."""
        return [search.lowest for search in self._find(ranks)]

    def borders_after(self, ranks: Sequence[int]) -> list[int]:
        """Like ``keys_at``, but raise if the next row has the same key, as a range boundary cannot split duplicates."""
        searches = self._find(ranks)
        for key, _, rank, n_rows in searches:
            if rank < n_rows - 1:
                raise InvalidRowsError(
                    f"the rows cannot be cut evenly, because {n_rows} of them have the key {key}"
                )
        return [search.lowest for search in searches]

    def _find(self, ranks: Sequence[int]) -> list[_Search]:
        searches = [
            _Search(self._lowest, self._highest, rank, self.n_rows) for rank in ranks
        ]
        # A small number of blocks fits in one histogram regardless of the key range.
        key_span = (
            self._highest - self._lowest if self._n_blocks > 2**HISTOGRAM_BITS else 0
        )
        for shift in reversed(
            range(0, max(key_span.bit_length(), HISTOGRAM_BITS + 1), HISTOGRAM_BITS)
        ):
            range_filter = reduce(
                operator.or_,
                (F.col("key").between(s.lowest, s.highest) for s in searches),
            )
            counts_df = (self._blocks if shift else self._keys).filter(range_filter)
            bins_df = counts_df.select(F.shiftright("key", shift).alias("bar"), "n")
            # Skip the shuffle and sum on the driver when each bin is one block or the row count is small.
            if (
                shift != HISTOGRAM_BITS
                and max(search.n_rows for search in searches) > 2**HISTOGRAM_BITS
            ):
                bins_df = bins_df.groupBy("bar").sum("n")
            histogram = Counter()
            for bin_id, count in bins_df.collect():
                histogram[bin_id] += count
            searches = [
                search.narrowed(sorted(histogram.items()), shift) for search in searches
            ]
        return searches
