"""Extract the main text of web pages by removing template content repeated across each host's pages."""

from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tallyfit.llm.columns import bind, map_text_batches
from tallyfit.llm.html_blocks import parse_outline
from tallyfit.operators.joins import broadcast_if_small, join_skewed_lookup
from tallyfit.sources.scratch import checkpoint_dataframe, materialize_scratch_table

_SUBTREE_TYPE = pa.struct({"hash": pa.int64(), "first": pa.int32(), "last": pa.int32()})
_OUTLINE_TYPE = pa.struct(
    {
        "blocks": pa.list_(pa.string()),
        "subtrees": pa.list_(_SUBTREE_TYPE),
        "content": pa.list_(pa.int32()),
        "declared": pa.bool_(),
    }
)
_HOST_PATTERN = (
    r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
)


class RecurrenceThreshold(NamedTuple):
    """Minimum count and fraction of a host's distinct pages that must contain a subtree to mark it as template."""

    min_pages: int
    min_share: float

    def reached(self, n_matching_pages: Column, n_pages: Column) -> Column:
        return (n_matching_pages >= self.min_pages) & (
            n_matching_pages >= self.min_share * n_pages
        )


def extract_main_text(
    pages: DataFrame,
    key: str = "page_id",
    url: str = "url",
    html: str = "html",
    recurrence: RecurrenceThreshold = RecurrenceThreshold(3, 0.4),
    recurrence_in_article: RecurrenceThreshold = RecurrenceThreshold(5, 0.8),
    widespread_pages: int = 1000,
) -> DataFrame:
    """Return one row per page with ``key``, ``url``, the main ``text``, ``n_blocks`` and ``n_template_blocks``.

    Each page is parsed once and its element subtrees are hashed. Hashes are counted per host, and recurring
    subtrees are removed. Pages are deduplicated by content for counting, so copies of an article are not
    mistaken for a template. Content marked up as the article uses the stricter ``recurrence_in_article``.
    Other subtrees are also removed if they appear on at least ``widespread_pages`` pages, regardless of host
    size, which catches section templates on large hosts. Frequency counts miss boilerplate that varies by page
    (such as comments) and templates of hosts with very few pages, so elements marked up as boilerplate are also
    dropped. The remaining blocks are joined with newlines, with entities decoded and whitespace collapsed.

    Pages are shuffled only if the templates are too large to broadcast, and a large host is never processed in
    a single task. Null or empty HTML yields empty text, and pages are never truncated by length or depth. Pages
    without a host share no template. Keys may be null or duplicated, duplicate rows are preserved, other
    columns are ignored, and empty input returns no rows.
    """

    def parse_outlines(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [parse_outline(page) for page in html_batch.to_pylist()], _OUTLINE_TYPE
        )

    host = F.coalesce(F.regexp_extract(F.lower(url), _HOST_PATTERN, 1), F.lit(""))
    page = map_text_batches(
        parse_outlines, from_arrow_type(_OUTLINE_TYPE).simpleString(), html
    )
    parsed = pages.select(
        F.col(key).alias("key"),
        F.col(url).alias("url"),
        host.alias("host"),
        page.alias("page"),
    )
    outlines = materialize_scratch_table(
        parsed.select(
            "key",
            "url",
            "host",
            "page.*",
            _content_hash(F.col("page")).alias("version"),
        )
    )
    templates, sections = _detect_templates(
        outlines, recurrence, recurrence_in_article, widespread_pages
    )
    with_templates = _with_section_templates(
        join_skewed_lookup(outlines, templates, ["host"], matches="n_rows"), sections
    )

    template_blocks = _template_block_positions("template")
    removed_blocks = F.when(
        F.col("declared"), _template_block_positions("article_template")
    ).otherwise(template_blocks)
    main_blocks = F.transform(
        F.array_except("content", removed_blocks),
        lambda position: F.col("blocks")[position],
    )
    return with_templates.select(
        F.col("key").alias(key),
        F.col("url").alias(url),
        F.array_join(main_blocks, "\n").alias("text"),
        F.size("blocks").alias("n_blocks"),
        F.size(template_blocks).alias("n_template_blocks"),
    )


def _content_hash(page: Column) -> Column:
    return F.xxhash64(
        F.transform(page["content"], lambda position: page["blocks"][position])
    )


def _detect_templates(
    outlines: DataFrame,
    recurrence: RecurrenceThreshold,
    recurrence_in_article: RecurrenceThreshold,
    widespread_pages: int,
) -> tuple[DataFrame, DataFrame]:
    """Return the host-level and section-level templates.

    Host templates have one row per host, with the recurring hashes as comma-separated strings. The hash count is
    bounded by subtrees per page divided by ``min_share``. Section templates have no such bound, so they have one
    row per ``host`` and ``hash``.
    """
    versions = outlines.groupBy("host", "version").agg(
        F.count("*").alias("n_rows"),
        F.min(F.array_distinct("subtrees.hash")).alias("hashes"),
    )
    size_aggs = F.sum("n_rows").alias("n_rows"), F.count("*").alias("n_pages")
    host_sizes = checkpoint_dataframe(versions.groupBy("host").agg(*size_aggs))
    hash_counts = (
        versions.where(F.col("host") != "")
        .select("host", F.explode("hashes").alias("hash"))
        .groupBy("host", "hash")
        .agg(F.count("*").alias("n_with"))
        .where(
            F.col("n_with")
            >= min(
                recurrence.min_pages, recurrence_in_article.min_pages, widespread_pages
            )
        )
    )
    rules = {"template": recurrence, "article_template": recurrence_in_article}
    meets_rule = {
        name: rule.reached(F.col("n_with"), F.col("n_pages"))
        for name, rule in rules.items()
    }
    is_section_template = (F.col("n_with") >= widespread_pages) & ~meets_rule[
        "template"
    ]
    is_recurring = (
        meets_rule["template"] | meets_rule["article_template"] | is_section_template
    )
    # Checkpointing before and after this join lets Spark split a skewed host across tasks.
    recurring = checkpoint_dataframe(
        hash_counts.join(host_sizes, "host").where(is_recurring)
    )
    hash_lists = [
        F.listagg(F.when(meets_rule[name], F.col("hash").cast("string")), ",").alias(
            name
        )
        for name in rules
    ]
    with_all_hosts = recurring.unionByName(host_sizes, allowMissingColumns=True)
    has_sections = (F.count_if(is_section_template) > 0).alias("has_sections")
    templates = (
        with_all_hosts.groupBy("host", "n_rows")
        .agg(*hash_lists, has_sections)
        .fillna("", list(rules))
    )
    return templates, recurring.where(is_section_template).select("host", "hash")


def _with_section_templates(pages: DataFrame, sections: DataFrame) -> DataFrame:
    """Append to ``template`` only the section hashes found on each page, so lists do not grow with host size."""
    if sections.isEmpty():
        return pages
    section_pages = pages.where("has_sections").withColumn(
        "layout", F.xxhash64("subtrees.hash")
    )
    layout_templates = (
        section_pages.groupBy("host", "layout")
        .agg(
            F.count("*").alias("n_copies"),
            F.first(F.array_distinct("subtrees.hash")).alias("hashes"),
        )
        .withColumn("hash", F.explode_outer("hashes"))
        .join(
            broadcast_if_small(
                sections.withColumn("listed", F.col("hash").cast("string"))
            ),
            ["host", "hash"],
            "left",
        )
        .groupBy("host", "layout", "n_copies")
        .agg(F.listagg("listed", ",").alias("section_template"))
    )
    enriched = join_skewed_lookup(
        section_pages, layout_templates, ["host", "layout"], matches="n_copies"
    )
    enriched = enriched.withColumn(
        "template", F.concat_ws(",", "template", "section_template")
    )
    return pages.where(~F.col("has_sections")).unionByName(
        enriched.select(*pages.columns)
    )


def _template_block_positions(template_col: str) -> Column:
    """Return the positions of blocks inside any subtree whose hash is listed in ``template_col``."""

    def block_positions(matched_hashes: Column) -> Column:
        subtrees = F.filter(
            "subtrees",
            lambda subtree: F.array_contains(matched_hashes, subtree["hash"]),
        )
        return F.flatten(
            F.transform(
                subtrees, lambda subtree: F.sequence(subtree["first"], subtree["last"])
            )
        )

    template_hashes = F.array_remove(F.split(template_col, ","), "").cast(
        "array<bigint>"
    )
    return F.array_distinct(
        bind(F.array_intersect("subtrees.hash", template_hashes), block_positions)
    )
