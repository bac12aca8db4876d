"""Extract the main text of web pages using per-host wrapper induction.

Simple tree matching aligns each page with its host's most common DOM outline (the pivot), giving
corresponding nodes the same slot name. Spark then counts the texts in each slot across all pages.
Constant texts form the template. The content container is the one with most of the variable text,
unless a smaller one holds the headline and a substantial share of that text.
Pages are only combined through aggregations, so a host of any size is distributed across all tasks.

Menus, adverts and comments also vary between pages. They are removed based on their markup,
high link density, or position outside the content container.
"""

from __future__ import annotations

import ast
import functools
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    array_max,
    array_size,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    exists,
    explode,
    expr,
    get,
    inline,
    length,
    lit,
    struct,
    when,
    xxhash64,
)

from flowsieve.functions.expressions import prevent_inlining
from flowsieve.llm import dom
from flowsieve.llm.batches import Columns, map_batches, split_text_batches
from flowsieve.llm.columns import url_host, whole_text
from flowsieve.operators.joins import join_lookup
from flowsieve.session import materialize_as_parquet

# Template text must appear on at least this share of the distinct pages that have its slot.
MIN_TEMPLATE_SHARE = 0.8
# It must also appear on this share of the host's pages, which caps a wrapper at 20 times the mean blocks per page.
MIN_HOST_SHARE = 0.05
# Near-duplicate articles share paragraphs, so text inside an article needs more pages to count as template.
MIN_PAGES, MIN_PAGES_IN_ARTICLE = 2, 4
# The content container is the innermost one with at least this share of the host's variable text.
CONTENT_SHARE = 2 / 3
# Lower threshold for containers with a variable headline, so long comments are not mistaken for the content.
HEADLINE_CONTENT_SHARE = 1 / 3

_PARSED_SCHEMA = """page_id bigint, url string, host string, outline string,
    blocks array<struct<place: int, text: string, is_link: boolean, is_headline: boolean, scope: int>>"""


def _parse_html_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in split_text_batches(batches, "html"):
        outlines, blocks = zip(*map(dom.parse_page, batch["html"].to_pylist()))
        yield batch["page_id"], batch["url"], batch["host"], list(
            map(repr, outlines)
        ), list(blocks)


@functools.lru_cache(maxsize=1024)
def _get_slot_names(outline: str, pivot: str) -> list[str]:
    return list(dom.slot_names(ast.literal_eval(outline), ast.literal_eval(pivot)))


def _align_outlines(outlines: pa.Array, pivots: pa.Array) -> pa.Array:
    return pa.array(
        map(_get_slot_names, outlines.to_pylist(), pivots.to_pylist()),
        pa.list_(pa.string()),
    )


def _page_key() -> Column:
    return struct("page_id", "url")


def align_pages(pages: DataFrame) -> DataFrame:
    """Parse each page once and align it with its host's pivot outline.

    Returns ``page_id``, ``url``, ``host``, ``blocks`` and ``slots`` (indexed by each block's ``place``).
    """
    html = pages.select(
        "page_id",
        "url",
        url_host(col("url")).alias("host"),
        whole_text("html").alias("html"),
    )
    parsed = materialize_as_parquet(
        map_batches(html, _parse_html_batches, _PARSED_SCHEMA)
    )
    outlines = parsed.groupBy("host", "outline").agg(
        count_if(array_size("blocks.place") > 0).alias("pages")
    )
    pivots = materialize_as_parquet(
        outlines.groupBy("host").agg(
            F.max(struct("pages", "outline")).outline.alias("pivot")
        )
    )
    slots = arrow_udf(_align_outlines, "array<string>")("outline", "pivot")
    return join_lookup(parsed, pivots, "host", _page_key()).select(
        "page_id", "url", "host", "blocks", slots.alias("slots")
    )


def _count_slot_texts(aligned: DataFrame) -> DataFrame:
    """Count distinct pages by host, by (host, slot) and by (host, slot, text hash). Rolled-up keys are null."""
    blocks = aligned.filter(col("host") != "").select(
        "host", xxhash64("blocks.text").alias("page"), "slots", inline("blocks")
    )
    hashed_blocks = blocks.select(
        "host",
        "page",
        "scope",
        "is_headline",
        get("slots", "place").alias("slot"),
        xxhash64(get("slots", "place"), "text").alias("mark"),
        when(col("is_link"), 0).otherwise(length("text")).alias("chars"),
    )
    grouping_sets = [
        ["host", "page"],
        ["host", "page", "slot"],
        ["host", "page", "slot", "mark"],
    ]
    markup_aggs = [F.max(name).alias(name) for name in ("scope", "is_headline")]
    return (
        hashed_blocks.groupingSets(grouping_sets, *grouping_sets[-1])
        .agg(F.max("chars").alias("chars"), *markup_aggs)
        .groupBy("host", "slot", "mark")
        .agg(count("*").alias("pages"), F.sum("chars").alias("chars"), *markup_aggs)
    )


def _find_template_texts(counts: DataFrame) -> DataFrame:
    counts = counts.withColumn("site", struct("host", "slot"))
    slots = counts.filter("mark IS NULL AND slot IS NOT NULL").select(
        "site", col("pages").alias("slot_pages")
    )
    hosts = counts.filter("slot IS NULL").select(
        "host", col("pages").alias("host_pages")
    )
    n_pages, text_hash = col("pages"), col("mark")
    min_pages = when(col("scope") == dom.ARTICLE, MIN_PAGES_IN_ARTICLE).otherwise(
        MIN_PAGES
    )
    repeated_texts = counts.filter(text_hash.isNotNull() & (n_pages >= min_pages))
    return join_lookup(
        join_lookup(repeated_texts, slots, "site", text_hash), hosts, "host", text_hash
    ).filter(
        (n_pages >= MIN_TEMPLATE_SHARE * col("slot_pages"))
        & (n_pages >= MIN_HOST_SHARE * col("host_pages"))
    )


def _select_content_containers(containers: DataFrame) -> DataFrame:
    """Select each host's ``content`` container based on its share of the ``total`` variable text."""

    def find_innermost(condition: Column) -> Column:
        return concat(F.max(when(condition, col("container"))), lit("/"))

    variable_chars = col("varying")
    headline_chars = col("headlines")
    total = col("total")
    by_share = find_innermost(variable_chars >= CONTENT_SHARE * total)
    by_headline = find_innermost(
        (headline_chars > 0)
        & (variable_chars - headline_chars >= HEADLINE_CONTENT_SHARE * total)
    )
    content = when(~by_share.startswith(by_headline), by_headline).otherwise(by_share)
    return containers.groupBy("host").agg(content.alias("content"))


def induce_wrappers(aligned: DataFrame) -> DataFrame:
    """Return each host's ``template`` (hashes of slot and text pairs) and the path of its ``content`` container."""
    counts = materialize_as_parquet(_count_slot_texts(aligned))
    all_text = counts.filter("mark IS NOT NULL").selectExpr(
        "host", "slot", "is_headline", "chars", "NULL AS mark"
    )
    ancestors_sql = "transform(sequence(1, regexp_count(slot, '/')), depth -> substring_index(slot, '/', depth))"
    template = collect_list(when(col("container") == "", col("mark")))
    headline_chars = F.sum(when(col("is_headline"), col("chars")))
    containers = materialize_as_parquet(
        all_text.union(
            _find_template_texts(counts).selectExpr(
                "host", "slot", "is_headline", "-chars", "mark"
            )
        )
        .withColumn("container", explode(expr(ancestors_sql)))
        .groupBy("host", "container")
        .agg(
            F.sum("chars").alias("varying"),
            headline_chars.alias("headlines"),
            template.alias("template"),
        )
    )
    root_containers = containers.filter(col("container") == "")
    totals = root_containers.select("host", col("varying").alias("total"))
    content_containers = _select_content_containers(
        join_lookup(containers, totals, "host", col("container"))
    )
    return content_containers.join(root_containers.select("host", "template"), "host")


def apply_wrappers(aligned: DataFrame, wrappers: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url`` and the ``text`` of each page's content blocks, joined by spaces.

    Explicit article markup takes precedence. A page with no blocks in its host's content container
    is assumed to use a different layout, so its variable text is not filtered by container.
    """

    def get_slot(block: Column) -> Column:
        return get("slots", block.place)

    def is_variable(block: Column) -> Column:
        return ~coalesce(
            array_contains("template", xxhash64(get_slot(block), block.text)),
            lit(False),
        )

    def is_prose(block: Column) -> Column:
        return (block.scope == col("scope")) & (
            (block.scope == dom.ARTICLE) | ~block.is_link
        )

    def is_in_container(block: Column) -> Column:
        return get_slot(block).startswith(coalesce("content", lit("/")))

    def is_content(block: Column) -> Column:
        return (
            (block.scope == dom.ARTICLE)
            | block.is_headline
            | is_in_container(block)
            | ~col("fits")
        )

    return (
        join_lookup(aligned, wrappers, "host", _page_key(), "left")
        .withColumn("blocks", prevent_inlining(F.filter("blocks", is_variable)))
        .withColumn("scope", prevent_inlining(array_max("blocks.scope")))
        .withColumn("blocks", prevent_inlining(F.filter("blocks", is_prose)))
        .withColumn("fits", prevent_inlining(exists("blocks", is_in_container)))
        .select(
            "page_id",
            "url",
            array_join(F.filter("blocks", is_content).text, " ").alias("text"),
        )
    )


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Extract the main text from each row's ``html``, returning ``page_id``, ``url`` and ``text``.

    Character references are decoded and whitespace is collapsed. Null or empty HTML gives empty text.
    Pages with identical content are counted once, so duplicate rows do not turn text into template.
    If the URL is null or has no host, only the page's own markup is used. Ties for a host's pivot go
    to the lexicographically last outline. Pages are never truncated, and a null ``page_id`` is
    preserved. Other columns are ignored, and empty input gives empty output.
    """
    aligned = align_pages(pages)
    return apply_wrappers(aligned, materialize_as_parquet(induce_wrappers(aligned)))
