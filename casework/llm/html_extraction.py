"""Extract the main text of web pages by removing site templates.

Each element's subtree is hashed, and Spark counts the pages per host that contain it. Subtrees that
recur on many pages form the site's template (Bar-Yossef and Rajagopalan, 2002), regardless of tag
names. This step shuffles only hashes, so it tolerates any skew across hosts. A section with its own
layout, such as a blog on a shop's host, has its own template.

Templates also have containers whose content changes on every page: teasers, ads, a dated footer.
Short containers are therefore hashed a second time without their text, and these structural hashes
(*skeletons*) are counted along with the full subtrees.

Frequency cannot detect long boilerplate that is unique to each page, such as a comment thread, or
anything on a host with only one or two pages. Those cases rely on the page's own markup.
"""

from collections import Counter
from collections.abc import Iterator
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from casework.llm.corpus import (
    ascii_lower,
    limit_arrow_batch_size,
    deduplicate_by_key,
    workspace,
)
from casework.llm.kernels.articles import PageMetrics, TemplateOccurrence
from casework.llm.kernels.markup import Outline, get_outermost_elements, parse_outlines
from casework.llm.kernels.texts import iter_chunks
from casework.llm.shuffles import Batches
from casework.operators.joins import join_aggregate
from casework.sources.scratch import materialize

_PAGE_COLUMNS = ["page_id", "host"]
_SUBTREE_COLUMNS = [
    "content",
    "slot",
    "siblings",
    "subtree",
    "first",
    "end",
    "verbatim",
    "vote",
]

# A slot has rotating content if at least this fraction of its subtree occurrences are recurring.
_ROTATING_CONTENT_THRESHOLD = 0.9


def extract_main_text(
    pages: DataFrame,
    min_pages: int = 3,
    min_share: float = 0.5,
    use_markup: bool = True,
    section_pages: int = 20,
) -> DataFrame:
    """Extract article text from ``pages(page_id, url, html)``, removing template subtrees.

    Returns ``page_id``, ``url``, ``text`` and its length in code points, ``n_chars``. Character
    references are decoded, whitespace within a block is collapsed to one space, and the trimmed
    blocks are joined with newlines; ``<br>`` ends a block. Scripts, styles, controls and hidden
    elements produce no text.

    ``n_template_blocks`` counts the blocks removed as template (see ``find_template_subtrees``).
    Inside an element marked as the article, a subtree is removed only if at least 90% of the host's
    pages contain it verbatim. With ``use_markup``, ``n_marked_blocks`` more are removed: blocks
    outside the article, and blocks whose tag, role or class places them in a menu, header, footer,
    sidebar, notice, ad, form or comment.

    Null or empty ``html`` produces empty text, and long pages are never truncated. Pages with a
    null ID are dropped. For duplicate IDs the greatest ``html`` is kept, with ties broken as in
    ``deduplicate_by_key``. Other columns are ignored; empty input produces an empty result.
    """
    pages = _prepare_pages(pages)
    template_list = F.collect_list(F.struct(*TemplateOccurrence._fields)).alias(
        "template"
    )
    subtrees = _find_template_subtrees(pages, min_pages, min_share, section_pages)
    templates = subtrees.groupBy("page_id").agg(template_list)
    # The lists grow with the crawl, so never broadcast them. A hash join avoids sorting the pages.
    pages_with_templates = pages.join(templates.hint("shuffle_hash"), "page_id", "left")
    count_fields = "n_chars long, n_template_blocks long, n_marked_blocks long"
    return pages_with_templates.mapInArrow(
        partial(_extract_text_batches, use_markup),
        f"page_id long, url string, text string, {count_fields}",
    )


def find_template_subtrees(
    pages: DataFrame,
    min_pages: int = 3,
    min_share: float = 0.5,
    section_pages: int = 20,
) -> DataFrame:
    """Find the subtrees of each page that belong to its host's template.

    A template subtree occurs on at least ``min_pages`` pages of the host, and either on
    ``min_share`` of all its pages or in a *rotating slot*: a layout position that meets the same
    share and nearly always holds recurring content, such as ads. If the subtree is the only element
    in its slot on every page (unlike a table cell), the slot need only occur on ``section_pages``
    pages, regardless of host size. Duplicate pages count once, even if they differ in boilerplate
    identified by markup. A page whose URL is null or lacks ``://`` has no template.

    A short container also belongs to the template if its skeleton meets these thresholds and, in
    most occurrences, lies outside the container with the page's headline and most of its prose.

    Returns ``page_id``, the subtree's text block range [``first``, ``end``), the number of host
    ``pages`` that contain it and their ``share``, and whether the match is ``verbatim`` or by
    skeleton only; a container can appear once for each. Edge cases are handled as in
    ``extract_main_text``.
    """
    return _find_template_subtrees(
        _prepare_pages(pages), min_pages, min_share, section_pages
    )


def _prepare_pages(pages: DataFrame) -> DataFrame:
    limit_arrow_batch_size(pages.sparkSession)
    html = F.coalesce(F.col("html").cast("string"), F.lit("")).alias("text")
    ids = F.col("page_id").cast("long")
    urls = F.col("url").cast("string")
    return deduplicate_by_key(pages.select(ids, urls, html), "page_id")


def _find_template_subtrees(
    pages: DataFrame, min_pages: int, min_share: float, section_pages: int
) -> DataFrame:
    if min_pages < 2:
        raise ValueError("a subtree needs two pages to recur")
    host = ascii_lower(F.regexp_extract("url", r"://([^/?#]*)", 1))
    pages_with_host = pages.filter(host != "").select(
        "page_id", F.xxhash64(host).alias("host"), "text"
    )
    with workspace(pages.sparkSession) as scratch:
        schema = ", ".join(f"{name} long" for name in _PAGE_COLUMNS + _SUBTREE_COLUMNS)
        subtrees = scratch.table(pages_with_host.mapInArrow(_list_subtrees, schema))
        distinct_pages = F.count_distinct("content")
        slot_aggs = F.min("slot").alias("slot"), F.bool_and(
            F.col("siblings") == 0
        ).alias("alone")
        counts = subtrees.groupBy("host", "subtree")
        counts = counts.agg(
            distinct_pages.alias("pages"), *slot_aggs, F.sum("vote").alias("votes")
        )
        counts = scratch.table(counts.filter(F.col("votes") > 0).drop("votes"))
        host_sizes = (
            subtrees.filter(F.col("first") == 0)
            .groupBy("host")
            .agg(distinct_pages.alias("size"))
        )

        is_recurring = F.col("pages") >= min_pages
        page_threshold = min_share * F.col("size")
        slots = counts.groupBy("host", "slot").agg(
            F.sum("pages").alias("filled"),
            F.sum(F.when(is_recurring, F.col("pages"))).alias("refilled"),
        )
        slots = join_aggregate(
            slots.filter(F.isnotnull("refilled")), host_sizes, "host"
        )
        slot_count = F.col("filled")
        is_frequent_slot = (slot_count >= page_threshold) | F.col("alone") & (
            slot_count >= section_pages
        )
        is_rotating = is_frequent_slot & (
            F.col("refilled") >= _ROTATING_CONTENT_THRESHOLD * slot_count
        )
        # Counts and templates grow with the crawl, so use join hints to prevent broadcasting them.
        candidates = join_aggregate(
            counts.filter(is_recurring).hint("merge"), slots, ["host", "slot"]
        )
        template = candidates.filter((F.col("pages") >= page_threshold) | is_rotating)
        template = scratch.table(
            template.withColumn("share", F.col("pages") / F.col("size"))
        )
        occurrences = subtrees.join(template.hint("shuffle_hash"), ["host", "subtree"])
        occurrences = occurrences.withColumn(
            "verbatim", F.col("verbatim").cast("boolean")
        )
        return materialize(occurrences.select("page_id", *TemplateOccurrence._fields))


def _parse_chunk_outlines(chunk: pa.RecordBatch) -> Iterator[Outline]:
    pages = chunk["text"].cast(pa.binary()).to_pylist()
    return parse_outlines(html.decode(errors="replace") for html in pages)


def _join_blocks(outline: Outline, keep_mask: np.ndarray) -> str:
    return "\n".join(compress(outline.blocks, keep_mask.tolist()))


def _list_subtrees(batches: Batches) -> Batches:
    for chunk in iter_chunks(batches):
        pages = enumerate(_parse_chunk_outlines(chunk))
        records = [
            (row, *subtree)
            for row, outline in pages
            for subtree in _iter_page_subtrees(outline)
        ]
        table = np.array(records, np.uint64).reshape(-1, 1 + len(_SUBTREE_COLUMNS))
        rows, *columns, removable = table.T.view(np.int64)
        page_columns = chunk.select(_PAGE_COLUMNS).take(rows).columns
        votes = np.where(removable, 1, -1)
        yield pa.record_batch(
            [*page_columns, *columns, votes], names=_PAGE_COLUMNS + _SUBTREE_COLUMNS
        )


def _iter_page_subtrees(outline: Outline) -> Iterator[tuple[int, ...]]:
    """Yield a page's full subtrees, then its skeletons. The last field flags removable ones."""
    page = PageMetrics(outline)
    elements = get_outermost_elements(outline.elements)
    content_hash = xxh3_64_intdigest(_join_blocks(outline, ~page.furniture()))
    slot_counts = Counter(elem.slot for elem in elements)
    for elem in elements:
        yield content_hash, elem.slot, slot_counts[
            elem.slot
        ] - 1, elem.digest, elem.first, elem.end, True, True
    # Give each skeleton its own slot so it does not inflate the counts of its container's slot.
    for container, skeleton, outside_main in page.skeletons():
        yield content_hash, skeleton, 0, skeleton, container.first, container.end, False, outside_main


def _extract_text_batches(use_markup: bool, batches: Batches) -> Batches:
    for chunk in iter_chunks(batches):
        results = []
        templates = chunk["template"].to_pylist()
        for outline, subtrees in zip(
            _parse_chunk_outlines(chunk), templates, strict=True
        ):
            page = PageMetrics(outline)
            boilerplate = page.furniture()
            keep_mask = non_template = ~page.template(
                [TemplateOccurrence(**subtree) for subtree in subtrees or ()],
                boilerplate,
            )
            if use_markup:
                keep_mask = non_template & ~boilerplate
                keep_mask &= page.article(keep_mask)
            text, (n_non_template, n_kept) = _join_blocks(outline, keep_mask), map(
                np.count_nonzero, (non_template, keep_mask)
            )
            results.append(
                (
                    text,
                    len(text),
                    len(non_template) - n_non_template,
                    n_non_template - n_kept,
                )
            )
        names = (
            "page_id",
            "url",
            "text",
            "n_chars",
            "n_template_blocks",
            "n_marked_blocks",
        )
        columns = (
            chunk["page_id"],
            chunk["url"],
            *map(pa.array, zip(*results, strict=True)),
        )
        yield pa.record_batch(list(columns), names=names)
