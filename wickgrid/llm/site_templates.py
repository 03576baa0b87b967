"""Extract the main text of web pages by removing boilerplate DOM subtrees that repeat across a host's pages."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickgrid.llm.batches import map_texts
from wickgrid.llm.expressions import extract_host, let
from wickgrid.llm.page_outline import CHROME, OUTLINE_SCHEMA, outline_page
from wickgrid.operators.joins import SizedLookup
from wickgrid.sources.scratch import stage, workspace


@dataclass(frozen=True)
class TemplateRules:
    """Minimum count and fraction of a host's distinct pages that must contain a subtree for it to count as template.

    Articles quote one another, so subtrees that overlap the article must meet higher thresholds.
    """

    min_pages: int = 3
    min_share: float = 0.01
    min_article_pages: int = 8
    min_article_share: float = 0.7


def outline_pages(pages: DataFrame) -> DataFrame:
    """Parse each page into text blocks and hashed subtrees, returned alongside ``page_id, url, host``."""
    pages_with_host = pages.select(
        "page_id", "url", extract_host("url").alias("host"), "html"
    )
    return map_texts(pages_with_host, "html", outline_page, OUTLINE_SCHEMA)


def find_templates(
    outlines: DataFrame, rules: TemplateRules = TemplateRules()
) -> DataFrame:
    """Return ``host, hash, n_pages`` for every template subtree. Duplicates of an article count as one page."""
    subtrees = F.array_distinct(
        F.transform(
            "subtrees", lambda tree: tree.dropFields("first_block", "last_block")
        )
    )
    outlines_with_host = outlines.filter(F.col("host").isNotNull())
    n_pages = F.col("n_pages")
    share = F.col("n_pages") / F.col("n_host_pages")
    is_template = F.when(
        F.col("in_article"),
        (n_pages >= rules.min_article_pages) & (share >= rules.min_article_share),
    ).otherwise((n_pages >= rules.min_pages) & (share >= rules.min_share))
    with workspace() as keep:
        distinct_pages = stage(
            outlines_with_host.groupBy("host", "fingerprint").agg(
                F.min(subtrees).alias("subtrees")
            )
        )
        host_page_counts = SizedLookup(
            distinct_pages.groupBy("host").agg(F.count("*").alias("n_host_pages")),
            ["host"],
        )
        by_subtree = distinct_pages.select("host", F.inline("subtrees")).groupBy(
            "host", "hash", "in_article"
        )
        subtree_counts = by_subtree.agg(F.count("*").alias("n_pages"))
        return keep(
            stage(
                host_page_counts.join(subtree_counts)
                .filter(is_template)
                .select("host", "hash", "n_pages")
            )
        )


def _non_template_block_indices() -> Column:
    """Return the indices of a page's blocks that are outside all of its host's ``templates``."""

    def get_block_indices(template_hashes: Column) -> Column:
        trees = F.filter(
            "subtrees", lambda tree: F.array_contains(template_hashes, tree["hash"])
        )
        return F.flatten(
            F.transform(
                trees, lambda tree: F.sequence(tree["first_block"], tree["last_block"])
            )
        )

    template_indices = let(
        F.array_intersect("subtrees.hash", "templates"), get_block_indices
    )
    return F.array_except(
        F.transform("zones", lambda _, index: index), template_indices
    )


def extract_main_text(
    pages: DataFrame, rules: TemplateRules = TemplateRules(), use_markup: bool = True
) -> DataFrame:
    """Return ``page_id, url, text, n_chars`` and the counts of blocks removed by template and markup filtering.

    Template detection misses user comments, rotating ads and boilerplate on hosts with few pages. With ``use_markup``,
    these blocks are also removed if their tags or class names identify them or if they are outside the article. The
    remaining blocks are joined in page order with a blank line between them, with character references decoded and
    whitespace collapsed to single spaces.

    Null or empty ``html`` produces empty text, and long pages are never truncated. Pages without a host have no
    template. Every input row produces one output row, including duplicates and rows with a null id. Other columns are
    ignored.
    """

    def is_content(block_index: Column) -> Column:
        return F.col("zones")[block_index] != CHROME

    outlines = outline_pages(pages)
    # Each template subtree appears on a minimum fraction of a host's pages, so the collected list is bounded by a
    # constant multiple of the subtrees per page.
    templates = (
        find_templates(outlines, rules)
        .groupBy("host")
        .agg(F.collect_list("hash").alias("templates"))
    )
    return (
        SizedLookup(templates, ["host"])
        .join(outlines, "left")
        .withColumn("left", _non_template_block_indices())
        .withColumn(
            "kept", F.filter("left", is_content) if use_markup else F.col("left")
        )
        .withColumn(
            "text",
            F.concat_ws(
                "\n\n", F.transform("kept", lambda index: F.col("blocks")[index])
            ),
        )
        .select(
            "page_id",
            "url",
            "text",
            F.length("text").cast("long").alias("n_chars"),
            (F.size("zones") - F.size("left")).alias("n_template_blocks"),
            (F.size("left") - F.size("kept")).alias("n_markup_blocks"),
        )
    )
