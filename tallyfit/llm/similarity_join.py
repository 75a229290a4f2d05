"""A self-join of documents on the Jaccard similarity of their word n-grams, using MinHash LSH.

1. Compute every row's band hashes in one scan, then deduplicate identical texts into a single node.
2. Shuffle nodes by band hash and drop singleton buckets.
3. Assign overlapping buckets to one bucket group (``home``), so a text is shuffled once rather than per band.
4. In very large groups, compare each text once with the group's consensus. Texts close enough to it provably
   form a clique, so their pairs are counted instead of compared.
5. Split each group into blocks; each pair of blocks is a tile. A task verifies a tile's remaining candidates
   on their full n-gram sets. It returns link counts and a spanning forest, never the pairs.
6. Merge the forests into connected components, which are the near-duplicate clusters.

A pair that collides in several buckets is counted only in the first bucket's group. Aggregates are materialized
before they are joined back, because only then can Spark split a skewed key across tasks.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfit.llm.cliques import find_cliques
from tallyfit.llm.columns import map_text_batches, unique_column_name, sanitize_text
from tallyfit.llm.components import find_connected_components
from tallyfit.llm.minhash import Banding, Grams
from tallyfit.operators.joins import broadcast_if_small
from tallyfit.sources.scratch import checkpoint_dataframe, materialize_scratch_table

# Maximum number of 64-bit rows in the bitmap used to prefilter a scan.
PREFILTER_ROWS = 2**18
# A bucket group with at most this many blocks has too few tiles to benefit from a two-pass comparison.
MAX_BLOCKS_PER_PASS = 8


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose word ``n``-gram sets have a Jaccard similarity of at least ``threshold``.

    Words are split on ASCII whitespace with A-Z lowercased, and n-grams are compared by 64-bit hashes.
    Every link is verified. A pair exactly at the threshold is found with probability ``recall``, and a more
    similar pair almost surely. Bucket sizes are not capped. A block holds about ``block_texts`` texts or
    ``block_bytes`` bytes, so a huge near-duplicate cluster is spread over many tasks instead of one large task.

    A text with fewer than ``n`` words is a single n-gram, so null, empty and blank texts all link to each
    other and to nothing else. Keys may be null or duplicated, and repeated rows count as exact duplicates.
    """

    key: str = "doc_id"
    text: str = "text"
    n: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    max_hashes: int = 128
    block_texts: int = 512
    block_bytes: int = 2**21
    seed: int = 0

    def classes(self, docs: DataFrame) -> DataFrame:
        """Return ``key``, ``class_id`` and ``n_links`` for each input row. Empty input produces no rows.

        ``n_links`` counts the other rows similar to this one, including exact duplicates. ``class_id`` is
        the minimum key in the row's connected component. Other input columns are ignored.
        """
        doc_digests, texts = self._distinct_texts(docs)
        verified = self._count_links(docs, self._blocks(texts))
        link_counts = verified.groupBy("node").agg(F.sum("n_links").alias("n_links"))
        n_links = F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1
        clustered = _with_roots(
            texts, find_connected_components(_get_forest_edges(verified))
        ).join(link_counts, "node", "left")
        clustered = checkpoint_dataframe(
            clustered.select("digest", "key", "root", n_links.alias("n_links"))
        )
        class_ids = broadcast_if_small(
            clustered.groupBy("root").agg(F.min("key").alias("class_id"))
        )
        assignments = clustered.drop("key").join(class_ids, "root")
        return doc_digests.join(assignments, "digest").select(
            F.col("key").alias(self.key), "class_id", "n_links"
        )

    def drop_duplicates(self, docs: DataFrame) -> DataFrame:
        """Keep exactly one row per cluster, choosing one with the minimum key. The schema is unchanged.

        Links are not counted here, so already connected texts need not be compared. A large bucket group is
        first compared with one of its blocks, which connects most of a near-duplicate cluster in linear
        time. Only the texts left unconnected are then compared with all the others.
        """
        _, texts = self._distinct_texts(docs)
        members = self._blocks(texts)
        is_deferred = _in_large_bucket() & (F.col("block") > 0)
        roots = find_connected_components(
            _get_forest_edges(
                self._verify(
                    docs, members, F.when(is_deferred, 1).otherwise(F.col("n_blocks"))
                )
            )
        )
        if not members.filter(is_deferred).isEmpty():
            remaining_links = self._verify_unconnected(
                docs,
                checkpoint_dataframe(_with_roots(members.filter(is_deferred), roots)),
            )
            roots = find_connected_components(
                roots.union(_get_forest_edges(remaining_links))
            )

        first = F.min(F.struct(F.col("key").isNull(), "key", "digest")).alias("first")
        representatives = (
            _with_roots(texts, roots)
            .groupBy("root")
            .agg(first)
            .select("first.key", "first.digest")
        )
        return self._pick(docs, checkpoint_dataframe(representatives))

    def _distinct_texts(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return each row's ``key`` and ``digest``, and one ``node`` per distinct text with its minimum ``key``."""
        sketches = materialize_scratch_table(
            docs.select(
                F.col(self.key).alias("key"),
                self._digest().alias("digest"),
                *self._sketch(),
            )
        )
        deduplicated = sketches.groupBy("digest").agg(
            F.min("key").alias("key"),
            F.count("*").alias("copies"),
            F.first("n_bytes").alias("n_bytes"),
            F.first("bands").alias("bands"),
        )
        return sketches.select("key", "digest"), materialize_scratch_table(
            deduplicated.withColumn("node", F.monotonically_increasing_id())
        )

    def _digest(self) -> Column:
        return F.unhex(F.md5(sanitize_text(self.text)))

    def _sketch(self) -> list[Column]:
        banding = Banding.for_recall(self.threshold, self.recall, self.max_hashes)
        n = self.n
        seed = self.seed

        def compute_band_hashes(texts: pa.Array) -> pa.Array:
            bands = banding.band_hashes(Grams.of(texts, n), seed)
            return pa.ListArray.from_arrays(
                np.arange(len(bands) + 1) * banding.n_bands, bands.ravel()
            )

        bands = map_text_batches(compute_band_hashes, "array<bigint>", self.text)
        return [
            F.octet_length(sanitize_text(self.text)).alias("n_bytes"),
            bands.alias("bands"),
        ]

    def _blocks(self, texts: DataFrame) -> DataFrame:
        """Return one row per text and bucket group, with the ``home_bands`` mapped to it, ``block`` and ``n_blocks``.

        A bucket's ``lead`` is its minimum node, and its group (``home``) is the minimum lead of that node's buckets.
        No links are known yet, so every node is its own ``root``.
        """
        entries = texts.select("node", F.posexplode("bands").alias("band", "bucket"))
        buckets = entries.groupBy("bucket").agg(
            F.min("node").alias("lead"), F.count("*").alias("size")
        )
        collisions = entries.join(
            broadcast_if_small(buckets.filter(F.col("size") > 1).drop("size")), "bucket"
        )
        node_leads = checkpoint_dataframe(
            collisions.groupBy("node", "lead").agg(
                F.collect_list("band").alias("bands")
            )
        )
        groups = broadcast_if_small(
            node_leads.groupBy("node").agg(F.min("lead")).toDF("lead", "home")
        )
        group_bands = F.flatten(F.collect_list("bands")).alias("home_bands")
        members = checkpoint_dataframe(
            node_leads.join(groups, "lead")
            .groupBy("node", "home")
            .agg(group_bands)
            .join(texts, "node")
        )
        block_counts = broadcast_if_small(
            members.groupBy("home").agg(self._n_blocks(F.lit(True)).alias("n_blocks"))
        )
        block = F.pmod(F.xxhash64("digest"), "n_blocks")
        return members.join(block_counts, "home").withColumns(
            {"block": block, "root": F.col("node")}
        )

    def _n_blocks(self, condition: Column) -> Column:
        n_texts = F.count_if(condition)
        n_bytes = F.sum(F.when(condition, F.col("n_bytes")))
        return F.least(
            F.ceil(F.greatest(n_texts / self.block_texts, n_bytes / self.block_bytes)),
            n_texts,
        )

    def _count_links(self, docs: DataFrame, members: DataFrame) -> DataFrame:
        """Return rows of ``node``, ``root`` and ``n_links``, counting each of a node's links exactly once."""
        large_groups = members.filter(_in_large_bucket())
        if large_groups.isEmpty():
            return self._verify(docs, members, n_partners=F.col("n_blocks"))
        cliques = find_cliques(
            self._with_texts(docs, large_groups), self.n, self.threshold
        )
        return cliques.union(
            self._verify_unconnected(
                docs,
                checkpoint_dataframe(_with_roots(members, _get_forest_edges(cliques))),
            )
        )

    def _verify_unconnected(self, docs: DataFrame, members: DataFrame) -> DataFrame:
        """Verify all pairs with different roots, skipping block pairs within a large group's largest component."""
        component_sizes = members.groupBy("home", "root").count()
        largest = component_sizes.groupBy("home").agg(
            F.max_by("root", "count").alias("largest")
        )
        members = members.join(broadcast_if_small(largest), "home")
        in_largest = _in_large_bucket() & (F.col("root") == F.col("largest"))
        block_hash = F.xxhash64("digest", "home")
        block_counts = self._n_blocks(in_largest).alias("n_inside"), self._n_blocks(
            ~in_largest
        ).alias("n_outside")
        members = members.join(
            broadcast_if_small(
                checkpoint_dataframe(members).groupBy("home").agg(*block_counts)
            ),
            "home",
        )
        n_inside = F.col("n_inside")
        n_outside = F.col("n_outside")
        block = F.when(in_largest, n_outside + F.pmod(block_hash, n_inside)).otherwise(
            F.pmod(block_hash, n_outside)
        )
        n_partners = F.when(in_largest, n_outside).otherwise(n_outside + n_inside)
        return self._verify(
            docs, members.filter(n_outside > 0).withColumn("block", block), n_partners
        )

    def _verify(
        self, docs: DataFrame, members: DataFrame, n_partners: Column
    ) -> DataFrame:
        """Compare each member's block with the first ``n_partners`` blocks of its bucket group."""
        tiles = (
            self._with_texts(docs, members)
            .withColumn("other", F.explode(F.sequence(F.lit(0), n_partners - 1)))
            .withColumns(
                {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
            )
            .select(
                "home",
                "low",
                "high",
                "block",
                "node",
                "root",
                "copies",
                "bands",
                "home_bands",
                "text",
            )
            .groupBy("home", "low", "high")
        )
        n, threshold = self.n, self.threshold

        def verify_tile(tile: pa.Table) -> pa.Table:
            return _summarize_links(
                tile.sort_by("node").combine_chunks().to_batches()[0], n, threshold
            )

        return checkpoint_dataframe(
            tiles.applyInArrow(verify_tile, "node bigint, root bigint, n_links bigint")
        )

    def _with_texts(self, docs: DataFrame, members: DataFrame) -> DataFrame:
        target_keys = members.select("key", "digest")
        candidates = self._pick(
            _bitmap_prefilter(
                docs.select(self.key, self.text), self.key, target_keys.select("key")
            ),
            target_keys,
        )
        texts = candidates.select(
            self._digest().alias("digest"), sanitize_text(self.text).alias("text")
        )
        return members.join(texts, "digest")

    def _pick(self, docs: DataFrame, target_keys: DataFrame) -> DataFrame:
        """Return one row per ``key`` and ``digest`` pair in ``target_keys``, deduplicating before the shuffle."""
        join_col = unique_column_name(docs, "identity")
        join_key = F.struct(
            F.col(self.key).alias("key"), self._digest().alias("digest")
        )
        deduplicated = docs.withColumn(join_col, join_key).dropDuplicates([join_col])
        return deduplicated.join(
            target_keys.select(F.struct("key", "digest").alias(join_col)),
            join_col,
            "semi",
        ).drop(join_col)


def _in_large_bucket() -> Column:
    return F.col("n_blocks") > MAX_BLOCKS_PER_PASS


def _get_forest_edges(verified: DataFrame) -> DataFrame:
    return verified.filter(F.col("root") < F.col("node")).select("node", "root")


def _with_roots(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    return (
        nodes.drop("root")
        .join(roots, "node", "left")
        .withColumn("root", F.coalesce("root", "node"))
    )


def _bitmap_prefilter(df: DataFrame, key: str, target_keys: DataFrame) -> DataFrame:
    """Filter ``df`` to ``target_keys`` without shuffling it, using a fixed-size bitmap. Allows false positives."""

    def get_row_index(column: str) -> Column:
        return F.pmod(F.shiftright(F.xxhash64(column), 6), F.lit(PREFILTER_ROWS))

    def get_bit_mask(column: str) -> Column:
        return F.call_function(
            "shiftleft",
            F.lit(1).cast("bigint"),
            F.xxhash64(column).bitwiseAND(63).cast("int"),
        )

    index_col = unique_column_name(df, "sieve_row")
    bits_col = unique_column_name(df, "sieve_bits")
    bitmap = target_keys.groupBy(get_row_index("key").alias(index_col)).agg(
        F.bit_or(get_bit_mask("key")).alias(bits_col)
    )
    join_condition = (get_row_index(key) == F.col(index_col)) & (
        F.col(bits_col).bitwiseAND(get_bit_mask(key)) != 0
    )
    return df.join(F.broadcast(bitmap), join_condition, "semi")


def _summarize_links(tile: pa.RecordBatch, n: int, threshold: float) -> pa.Table:
    """For each linked node in a tile, return its local component's minimum node and its number of linked rows."""
    node, known_root, block, copies = (
        tile[name].to_numpy() for name in ("node", "root", "block", "copies")
    )
    bands = tile["bands"].flatten().to_numpy().reshape(len(tile), -1)
    group_band_mask = np.zeros(bands.shape, bool)
    group_band_mask[
        tile["home_bands"].value_parent_indices(), tile["home_bands"].flatten()
    ] = True

    candidate_mask = np.zeros((len(tile), len(tile)), bool)
    for band, in_group in zip(bands.T[::-1], group_band_mask.T[::-1]):
        np.copyto(candidate_mask, in_group, where=band[:, None] == band)
    join_sides = block if tile["low"][0] != tile["high"][0] else node
    candidate_mask &= (join_sides[:, None] != join_sides) & (
        known_root[:, None] != known_root
    )

    overlaps = Grams.of(tile["text"], n).overlaps()
    sizes = overlaps.diagonal()
    adjacency = candidate_mask & (
        overlaps / (sizes[:, None] + sizes - overlaps) >= threshold
    )
    root = np.arange(len(tile))
    while (
        (min_root := np.where(adjacency, root, root[:, None]).min(axis=1)) < root
    ).any():
        root = min_root[min_root]
    return pa.table(
        {"node": node, "root": node[root], "n_links": adjacency @ copies}
    ).filter(adjacency.any(axis=1))
