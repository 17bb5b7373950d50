"""Extract the main text of web pages by removing each site's template.

Each element subtree is hashed together with its position in the page (its slot). Spark counts the
hashes per host, and subtrees that recur across a host's pages are removed. Non-article content
that varies between pages, such as reader comments, is detected from its markup (see `html_page`).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from matchlake.llm import arrays
from matchlake.llm.html_page import Page
from matchlake.llm.steps import (
    Batches,
    Columns,
    map_batches,
    salted_lookup_join,
    checkpoint_and_count,
)
from matchlake.llm.tables import deduplicate_by_id, read_table
from matchlake.llm.urls import extract_host
from matchlake.operators.joins import BROADCAST_KEYS

_SUBTREES_TYPE = "array<struct<slot: long, digest: long, is_prose: boolean>>"


@dataclass(frozen=True)
class TemplateThresholds:
    """Thresholds for treating a subtree as part of its host's template. Duplicate pages count once.

    A subtree must appear on at least `min_pages` pages and be either fixed (on at least `share` of
    the host's pages) or rotating, like an advert (in a slot that recurring subtrees fill at least
    `share` of the time). A rotating subtree must appear on at least `min_turn` of the pages, which
    also bounds the template size. Prose within article markup is removed only if it is fixed and
    appears on at least `min_prose_pages` pages.
    """

    min_pages: int = 3
    min_prose_pages: int = 6
    share: float = 0.8
    min_turn: float = 0.01


def site_templates(
    pages: DataFrame, thresholds: TemplateThresholds = TemplateThresholds()
) -> DataFrame:
    """Return (host, digest, pages) for the subtrees that make up each host's template."""
    return _detect_templates(_prepare_pages(pages), thresholds)


def extract_main_text(
    pages: DataFrame, thresholds: TemplateThresholds = TemplateThresholds()
) -> DataFrame:
    """Extract (page_id, url, text) from `pages` (page_id, url, html), with one line per block.

    Character references are decoded, and whitespace within a block is collapsed. Null or empty
    HTML gives empty text, and pages are never truncated. A page whose URL is null or has no host
    has no template and is filtered by its markup alone.
    """
    prepared_pages = _prepare_pages(pages)
    subtrees, num_subtrees = checkpoint_and_count(
        _detect_templates(prepared_pages, thresholds)
    )
    templates = subtrees.groupBy("host").agg(F.collect_list("digest").alias("template"))
    if num_subtrees <= BROADCAST_KEYS:
        joined = prepared_pages.join(F.broadcast(templates), "host", "left")
    else:
        joined = salted_lookup_join(
            prepared_pages, templates, ["host"], "page_id", "left"
        )
    return map_batches(
        joined.drop("host"),
        _extract_text_batches,
        "page_id long, url string, text string",
    )


def page_main_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the main text of every page, with its length in code points."""
    texts = extract_main_text(read_table(spark, sf_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def _prepare_pages(pages: DataFrame) -> DataFrame:
    typed_pages = pages.selectExpr(
        "bigint(page_id) AS page_id",
        "string(url) AS url",
        "coalesce(string(html), '') AS text",
    )
    return deduplicate_by_id(typed_pages, "page_id", "text", "url").withColumns(
        {"text": F.col("text").cast("binary"), "host": extract_host("url")}
    )


def _detect_templates(
    prepared_pages: DataFrame, thresholds: TemplateThresholds
) -> DataFrame:
    schema = f"host string, content long, subtrees {_SUBTREES_TYPE}"
    hashed = map_batches(
        prepared_pages.select("host", "text").dropna(), _hash_subtrees, schema
    )
    distinct_pages, _ = checkpoint_and_count(
        hashed.groupBy("host", "content").agg(F.min("subtrees").alias("subtrees"))
    )
    occurrences = distinct_pages.selectExpr("host", "inline(subtrees)")
    recurring, _ = checkpoint_and_count(
        occurrences.groupBy("host", "slot", "digest", "is_prose")
        .agg(F.count("*").alias("pages"))
        .filter(F.col("pages") >= thresholds.min_pages)
    )
    slot_stats = (
        occurrences.selectExpr("host", "slot", "1L AS uses", "0L AS pages")
        .union(recurring.selectExpr("host", "slot", "0L", "pages"))
        .groupBy("host", "slot")
        .agg(F.expr("sum(pages) / sum(uses) AS recurring_share"))
    )
    host_stats = distinct_pages.groupBy("host").agg(F.count("*").alias("host_pages"))
    candidates = salted_lookup_join(recurring, slot_stats, ["host", "slot"], "digest")
    candidates = salted_lookup_join(candidates, host_stats, ["host"], "digest")
    is_fixed = f"pages >= {thresholds.share} * host_pages AND (NOT is_prose OR pages >= {thresholds.min_prose_pages})"
    is_rotating = f"pages >= {thresholds.min_turn} * host_pages AND NOT is_prose AND recurring_share >= {thresholds.share}"
    return candidates.filter(f"({is_fixed}) OR ({is_rotating})").select(
        "host", "digest", "pages"
    )


def _hash_subtrees(batches: Batches) -> Columns:
    def hash_page(html: bytes) -> tuple[int, list[tuple]]:
        page = Page(html.decode(errors="replace"))
        subtrees = {(tree.slot, tree.digest, tree.is_prose) for tree in page.subtrees}
        return xxh3_64_intdigest(page.main_text().encode()) >> 1, sorted(subtrees)

    for batch in arrays.rebatch_by_text_size(batches):
        yield batch["host"], *zip(*map(hash_page, batch["text"].to_pylist()))


def _extract_text_batches(batches: Batches) -> Columns:
    def extract_page_text(html: bytes, template: list[int] | None) -> str:
        return Page(html.decode(errors="replace")).main_text(set(template or ()))

    for batch in arrays.rebatch_by_text_size(batches):
        templates = batch["template"].to_numpy(zero_copy_only=False)
        templates = [
            None if digests is None else digests.tolist() for digests in templates
        ]
        texts = list(map(extract_page_text, batch["text"].to_pylist(), templates))
        yield batch["page_id"], batch["url"], texts
