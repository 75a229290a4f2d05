"""Find cliques of near-duplicate texts without pairwise comparisons.

Take any set of ``c`` n-grams as a centre, and suppose a text is missing ``m`` of them and has ``e`` extra ones.
Two texts have an intersection of at least ``c - m1 - m2`` n-grams and a union of at most ``c + e1 + e2``. All texts
with ``c - 2m > t (c + 2e)`` therefore have a pairwise Jaccard similarity above ``t``. They form a clique, whose
edge count follows from its size.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfit.llm.columns import BATCH_BYTES
from tallyfit.llm.minhash import Grams
from tallyfit.llm.words import byte_slices
from tallyfit.operators.joins import broadcast_if_small, join_skewed_lookup
from tallyfit.sources.scratch import checkpoint_dataframe, materialize_scratch_table


def find_cliques(members_df: DataFrame, ngram_size: int, threshold: float) -> DataFrame:
    """Return each clique member's ``node``, ``root`` (the clique's minimum node) and ``n_links`` within the clique.

    ``members_df`` has one row per candidate group (``home``) and ``node``, with the node's ``text``, ``copies``
    and ``block`` out of the group's ``n_blocks``. A group's centre is the consensus of its first block. A poor
    centre shrinks the clique but never causes false positives. A text near the centre of several groups is
    assigned to the one with the lowest ``home``.
    """

    def compute_centre(block: pa.Table) -> pa.Table:
        centre = Grams.of(block["text"].combine_chunks(), ngram_size).consensus()
        return block.select(["home", "n_blocks"])[:1].append_column(
            "centre", pa.array([centre.tobytes()])
        )

    def filter_near_centre(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in byte_slices(batch["text"], BATCH_BYTES)
        ):
            for group_id in chunk["home"].unique():
                group = chunk.filter(pc.equal(chunk["home"], group_id))
                centre = np.frombuffer(group["centre"][0].as_py(), np.uint64)
                is_near_centre = are_near_centre(
                    Grams.of(group["text"], ngram_size), centre, threshold
                )
                yield group.select(["home", "node", "copies"]).filter(is_near_centre)

    members_df = materialize_scratch_table(
        members_df.select("home", "block", "n_blocks", "node", "copies", "text")
    )
    first_blocks = members_df.filter(F.col("block") == 0).groupBy("home")
    centres_df = first_blocks.applyInArrow(
        compute_centre, "home bigint, n_blocks bigint, centre binary"
    )
    clique_members_df = checkpoint_dataframe(
        join_skewed_lookup(
            members_df.drop("block", "n_blocks"),
            centres_df,
            ["home"],
            matches="n_blocks",
        )
        .mapInArrow(filter_near_centre, "home bigint, node bigint, copies bigint")
        .groupBy("node", "copies")
        .agg(F.min("home").alias("home"))
    )
    cliques_df = clique_members_df.groupBy("home").agg(
        F.min("node").alias("root"), F.sum("copies").alias("n_rows")
    )
    n_links = (F.col("n_rows") - F.col("copies")).alias("n_links")
    return clique_members_df.join(broadcast_if_small(cliques_df), "home").select(
        "node", "root", n_links
    )


def are_near_centre(ngrams: Grams, centre: np.ndarray, threshold: float) -> np.ndarray:
    """Return a mask of texts close enough to ``centre`` to guarantee pairwise similarity above ``threshold``."""
    unique_ngrams, ngram_idx, text_idx = ngrams.entries()
    n_shared = np.bincount(
        text_idx, np.isin(unique_ngrams, centre, assume_unique=True)[ngram_idx]
    )
    n_missing = len(centre) - n_shared
    n_extra = np.bincount(text_idx) - n_shared
    return len(centre) - 2 * n_missing > threshold * (len(centre) + 2 * n_extra)
