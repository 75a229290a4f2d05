"""Join helpers that check size before broadcasting and keep hot keys out of the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType

from tallyfit.errors import SchemaError
from tallyfit.session import broadcast_limit
from tallyfit.sources.scratch import checkpoint_dataframe

SKEWED_KEY_BYTES = 8 * 1024**2


def join_null_safe(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe equi-join. The join keys appear once in the result."""
    key_aliases = {key: f"_right_{key}" for key in keys}
    condition = [
        F.col(key).eqNullSafe(F.col(right_key))
        for key, right_key in key_aliases.items()
    ]
    return left_df.join(right_df.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Checkpoint the DataFrame and add a broadcast hint if its measured size is within the broadcast threshold."""
    df, size_bytes, _ = _checkpoint_with_stats(df, F.lit(0))
    return F.broadcast(df) if size_bytes <= broadcast_limit(df.sparkSession) else df


def join_skewed_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    matches: str,
    max_hot_key_bytes: int = SKEWED_KEY_BYTES,
) -> DataFrame:
    """Join ``df``, whose join keys may be heavily skewed, to a lookup table with one row per key.

    ``matches`` names the lookup column holding each key's approximate row count in ``df``. A lookup within
    the session's broadcast threshold is broadcast in full. Otherwise only hot keys are broadcast: those whose
    share of the rows is at least their share of ``max_hot_key_bytes``, which keeps the broadcast within that
    budget. Each remaining key has a tiny share of the rows, so it is safe to shuffle.
    """
    lookup_df, size_bytes, total_matches = _checkpoint_with_stats(
        lookup_df, F.col(matches)
    )
    if size_bytes <= broadcast_limit(df.sparkSession):
        return join_null_safe(df, F.broadcast(lookup_df), keys)

    is_hot_key = F.col(matches) * float(max_hot_key_bytes) >= _estimate_row_bytes(
        lookup_df
    ) * max(total_matches, 1.0)
    hot_lookup_df = lookup_df.filter(is_hot_key)
    non_skewed_df = join_null_safe(
        df, F.broadcast(hot_lookup_df.select(*keys)), keys, "left_anti"
    )
    return join_null_safe(df, F.broadcast(hot_lookup_df), keys).unionByName(
        join_null_safe(non_skewed_df, lookup_df.filter(~is_hot_key).hint("merge"), keys)
    )


def _checkpoint_with_stats(
    df: DataFrame, weight: Column
) -> tuple[DataFrame, int, float]:
    """Checkpoint the DataFrame, collecting its estimated size in bytes and total weight in the same pass."""
    observation = Observation()
    metrics = F.sum(_estimate_row_bytes(df)).alias("size"), F.sum(
        weight.cast("double")
    ).alias("weight")
    df = checkpoint_dataframe(df.observe(observation, *metrics))
    return df, observation.get["size"] or 0, observation.get["weight"] or 0.0


def _estimate_row_bytes(df: DataFrame) -> Column:
    row_bytes = F.lit(8 + 8 * len(df.columns)).cast("bigint")
    for field in df.schema:
        if not isinstance(field.dataType, AtomicType):
            raise SchemaError(f"cannot measure the nested column {field.name!r}")
        if isinstance(field.dataType, StringType | BinaryType):
            row_bytes += F.coalesce(F.octet_length(field.name), F.lit(0))
    return row_bytes
