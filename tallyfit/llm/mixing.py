"""Weighted corpus mixing with hierarchical token budget allocation, e.g. by domain, language and source."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyfit.llm.columns import split_on_whitespace, unique_column_name
from tallyfit.operators.joins import join_skewed_lookup
from tallyfit.sources.scratch import checkpoint_dataframe, materialize_scratch_table

# Each leaf's cutoff is refined using the leading 8 bits of the sampling hash, then the leading 22, then all 64.
DRAW_SHIFTS = (56, 42, 0)


@dataclass(frozen=True)
class MixtureLevel:
    """One level of the mixture hierarchy. Siblings split their parent's budget in proportion to their weights.

    A ``value`` that is null or missing from ``weights`` gets the ``default`` weight. Weight 0 excludes a branch.
    """

    value: Column | str
    weights: Mapping[str, float] = field(default_factory=dict)
    default: float = 1.0

    def __post_init__(self):
        if not all(
            math.isfinite(weight) and weight >= 0
            for weight in [*self.weights.values(), self.default]
        ):
            raise ValueError("weights must be finite and not negative")

    def name(self) -> Column:
        """Return the row's branch name at this level as a string."""
        return (F.col(self.value) if isinstance(self.value, str) else self.value).cast(
            "string"
        )

    def weight_of(self, name: Column) -> Column:
        """Return the weight of the named branch."""
        cases = [
            F.when(name == branch, float(weight))
            for branch, weight in self.weights.items()
        ]
        return F.coalesce(*cases, F.lit(float(self.default)))


class Mixture:
    """A sample of ``docs`` whose token distribution matches the weights of ``levels`` as closely as the data allows.

    The budget is ``total_tokens`` if set, otherwise ``corpus_share`` of all tokens. A leaf's capacity is its
    token count times ``max_epochs``. Budget beyond a branch's capacity is redistributed to its siblings, and to
    an ancestor's other branches only once the siblings are exhausted too. Each leaf is then sampled epoch by
    epoch, each in its own seeded order, until its budget is reached. The last document is not truncated.

    ``tokens`` gives a row's length and defaults to its word count. Only lengths and hashes are shuffled, and no
    leaf is sorted. Null is a branch like any other value. Rows without tokens, such as null and empty texts,
    are never selected. Rows in a leaf with the same key and text tie and are selected together. The
    sample depends only on the rows and the seed. Empty input produces no rows.
    """

    def __init__(
        self,
        docs: DataFrame,
        levels: Sequence[MixtureLevel],
        total_tokens: int | None = None,
        corpus_share: float = 1.0,
        max_epochs: float = 1.0,
        seed: int = 0,
        key: str = "doc_id",
        text: str = "text",
        tokens: Column | None = None,
    ):
        if not levels or max_epochs <= 0 or corpus_share < 0 or (total_tokens or 0) < 0:
            raise ValueError(
                "a mixture needs a level, a positive max_epochs and a budget that is not negative"
            )
        self._docs = docs
        self._levels = levels
        self._seed = seed
        self._leaf = F.to_json(F.array(*(level.name() for level in levels)))
        self._identity = F.xxhash64(key, text)
        self._tokens = (
            F.size(split_on_whitespace(text)) if tokens is None else tokens
        ).cast("bigint")

        sizes = docs.select(
            self._leaf.alias("leaf"),
            self._identity.alias("identity"),
            self._tokens.alias("tokens"),
        )
        self._sizes = materialize_scratch_table(sizes).filter(F.col("tokens") > 0)
        leaves = self._sizes.groupBy("leaf").agg(
            F.sum("tokens").alias("n_tokens"), F.count("*").alias("n_docs")
        )
        leaves = checkpoint_dataframe(
            leaves.withColumn("path", F.from_json("leaf", "array<string>"))
        )
        if total_tokens is None:
            total_tokens = corpus_share * (
                leaves.agg(F.sum("n_tokens")).first()[0] or 0
            )
        self._leaves = checkpoint_dataframe(
            leaves.join(
                self._allocate(leaves, total_tokens, max_epochs), "path", "left"
            )
        )

    def budgets(self) -> DataFrame:
        """Return one row per leaf with its ``path``, ``n_docs``, ``n_tokens`` and token ``budget``."""
        return self._leaves.select(
            "path", "n_docs", "n_tokens", F.coalesce("budget", F.lit(0)).alias("budget")
        )

    def select(self) -> DataFrame:
        """Return one row per sampled document and epoch, adding or replacing ``n_tokens`` and a 0-based ``epoch``."""
        cutoffs = self._cuts()
        leaf, full_epochs, cutoff, n_docs = temp_cols = [
            unique_column_name(self._docs, f"_{name}") for name in cutoffs.columns
        ]
        joined = join_skewed_lookup(
            self._docs.withColumn(leaf, self._leaf),
            cutoffs.toDF(*temp_cols),
            [leaf],
            matches=n_docs,
        )
        in_partial_epoch = F.coalesce(
            self._draw(self._identity, F.col(full_epochs)) <= F.col(cutoff),
            F.lit(False),
        )
        n_epochs = F.col(full_epochs) + in_partial_epoch.cast("int")
        tokens_per_epoch = F.filter(
            F.array_repeat(self._tokens, n_epochs), lambda n_tokens: n_tokens > 0
        )
        epoch = unique_column_name(joined, "_epoch")
        n_tokens = unique_column_name(joined, "_n_tokens")
        exploded = joined.select(
            "*", F.posexplode(tokens_per_epoch).alias(epoch, n_tokens)
        )
        return exploded.withColumns(
            {"n_tokens": F.col(n_tokens), "epoch": F.col(epoch)}
        ).drop(epoch, n_tokens, *temp_cols)

    def _draw(self, row_hash: Column, epoch: Column) -> Column:
        return F.xxhash64(F.lit(self._seed), epoch, row_hash)

    def _allocate(
        self, leaves: DataFrame, total_tokens: float, max_epochs: float
    ) -> DataFrame:
        """Allocate the token budget top-down. A node's capacity is the total capacity of its leaves."""
        for depth, level in enumerate(self._levels):
            leaves = leaves.filter(level.weight_of(F.col("path")[depth]) > 0)
        nodes = None
        for depth, level in enumerate(self._levels):
            children = (
                leaves.groupBy(F.slice("path", 1, depth + 1).alias("path"))
                .agg(F.sum(F.floor(F.col("n_tokens") * max_epochs)).alias("supply"))
                .withColumns(
                    {
                        "parent": F.slice("path", 1, depth),
                        "weight": level.weight_of(F.col("path")[depth]),
                    }
                )
            )
            if nodes is None:
                children = children.withColumn("to_share", F.lit(float(total_tokens)))
            else:
                children = children.join(nodes.toDF("parent", "to_share"), "parent")
            nodes = _allocate_budget(children)
        return nodes.withColumn("budget", F.round("budget").cast("bigint"))

    def _cuts(self) -> DataFrame:
        """Compute each leaf's ``whole_epochs`` and ``cut``, the largest sampling hash in its final partial epoch.

        Token histograms over progressively longer hash prefixes locate the point where the budget is exhausted.
        """
        plans = self._leaves.filter(F.col("budget") > 0).select(
            "leaf",
            "n_docs",
            F.expr("budget div n_tokens").cast("int").alias("whole_epochs"),
            (F.col("budget") % F.col("n_tokens")).alias("rest"),
        )
        sampling_hash = self._draw(F.col("identity"), F.col("whole_epochs"))
        search_state = plans.filter(F.col("rest") > 0)
        in_range = F.lit(True)
        for shift in DRAW_SHIFTS:
            preceding_tokens = F.sum("tokens").over(
                Window.partitionBy("leaf").orderBy("cut")
            ) - F.col("tokens")
            search_state = (
                join_skewed_lookup(
                    self._sizes, search_state, ["leaf"], matches="n_docs"
                )
                .filter(in_range)
                .groupBy(
                    *plans.columns, F.shiftright(sampling_hash, shift).alias("cut")
                )
                .agg(F.sum("tokens").alias("tokens"))
                .withColumn("rest", F.col("rest") - preceding_tokens)
                .filter(F.col("rest").between(1, F.col("tokens")))
                .drop("tokens")
            )
            in_range = F.shiftright(sampling_hash, shift) == F.col("cut")
        cutoffs = plans.join(search_state.select("leaf", "cut"), "leaf", "left")
        return cutoffs.select("leaf", "whole_epochs", "cut", "n_docs")


def _allocate_budget(children: DataFrame) -> DataFrame:
    """Split each parent's budget by weighted water-filling: each child gets ``min(supply, weight * rate)``.

    Children reach capacity in order of supply per weight. Assuming only the preceding children are at capacity
    gives each child a lower bound on the rate that exhausts the budget. The rate is the largest of these bounds.
    """
    sibling_window = Window.partitionBy("parent")
    sort_keys = [F.col("supply") / F.col("weight"), F.col("path")]
    preceding_supply = F.sum("supply").over(sibling_window.orderBy(*sort_keys)) - F.col(
        "supply"
    )
    remaining_weight = F.sum("weight").over(
        sibling_window.orderBy(*(column.desc() for column in sort_keys))
    )
    rate_bounds = children.withColumn(
        "rate", (F.col("to_share") - preceding_supply) / remaining_weight
    )
    return rate_bounds.select(
        "path",
        F.least(F.max("rate").over(sibling_window) * F.col("weight"), "supply").alias(
            "budget"
        ),
    )
