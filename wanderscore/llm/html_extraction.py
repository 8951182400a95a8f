"""Extract a page's main text by diffing it against neighbouring pages on the same host.

Pages that are adjacent in URL path order usually share a template. Their lines are aligned by
longest common subsequence (LCS), and the shared lines are treated as the template. Link-only lines
align by DOM path, so menus are removed even if their entries rotate. Diffing cannot detect ads and
footers whose text varies between pages, so ``parse_html_lines`` also drops elements that the markup
identifies as boilerplate.

Duplicate pages share the article too, so they must not be used as neighbours. Pages are
deduplicated by their *key line*, the line that scores highest for length and rarity on the host.
This does not depend on what fraction of a page is template.

Pairing and alignment operate on line hashes. Paths are numbered in range partitions and joined on
adjacent row numbers, so a skewed host with a third of all pages is spread over many tasks.
"""

from __future__ import annotations

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wanderscore.llm.alignment import find_lcs_indices
from wanderscore.llm.documents import make_row_udf, encode_utf8
from wanderscore.llm.html_lines import parse_html_lines
from wanderscore.llm.urls import url_host, url_path
from wanderscore.operators.joins import lookup_join
from wanderscore.operators.numbering import number_rows
from wanderscore.sources.scratch import Workspace, materialize

_VERSION_KEY = ["host", "html_hash"]
_CONTENT_KEY = ["host", "content"]
_ARTICLE_KEY = ["host", "key_line"]
_OUTLINE_TYPE = (
    "struct<lines array<long>, sizes array<int>, is_marked_prose array<boolean>>"
)

# A line at least this long may be an article paragraph even if it appears on most pages.
_PARAGRAPH_CHARS = 160


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return each row's ``page_id``, ``url`` and main ``text``, with blank lines between blocks.

    A line is removed if it aligns with both the previous and the next page of its host in path
    order, or with the only neighbour. Duplicates count as one page, at their smallest path. Lines
    marked up as article paragraphs or headings are kept, even if a neighbour quotes them.

    Pages with no host or no neighbours are cleaned using markup alone. Null HTML yields empty text,
    and very long pages are parsed and aligned without truncation. Each input row produces one output
    row regardless of its id; duplicate rows get the same result, and empty input gives empty output.
    """
    prepared_pages = pages.select(
        "page_id",
        "url",
        url_host("url").alias("host"),
        url_path("url").alias("path"),
        F.xxhash64("html").alias("html_hash"),
        encode_utf8("html").alias("html"),
    )
    outline = make_row_udf(_build_outline, _OUTLINE_TYPE)("html").alias("outline")
    with Workspace() as workspace:
        outlines = workspace.materialize(
            prepared_pages.where(F.col("host") != "")
            .select(*_VERSION_KEY, "path", outline)
            .withColumn("content", F.xxhash64("outline"))
        )
        distinct_pages = workspace.materialize(
            outlines.where(F.size("outline.lines") > 0)
            .groupBy(_CONTENT_KEY)
            .agg(F.min("path").alias("path"), F.first("outline").alias("outline"))
        )
        keyed_pages = workspace.materialize(
            distinct_pages.join(_select_key_lines(distinct_pages), _CONTENT_KEY)
        )
        versions = outlines.select(*_VERSION_KEY, "content").distinct()
        templates = materialize(
            lookup_join(
                versions, _find_template_lines(keyed_pages), _CONTENT_KEY, "inner"
            )
        )

    text = make_row_udf(_strip_template_lines, "string")("html", "template")
    return lookup_join(prepared_pages, templates, _VERSION_KEY).select(
        "page_id", "url", text.alias("text")
    )


def _select_key_lines(distinct_pages: DataFrame) -> DataFrame:
    """Select the ``key_line`` of each distinct page, preferring long lines rare on its host."""
    sized_lines = F.arrays_zip(
        F.col("outline.lines").alias("line"), F.col("outline.sizes").alias("size")
    )
    lines = distinct_pages.select(*_CONTENT_KEY, F.inline(sized_lines))
    page_counts = distinct_pages.groupBy("host").agg(F.count("*").alias("n_pages"))
    page_lines = distinct_pages.select(
        "host", F.explode(F.array_distinct("outline.lines")).alias("line")
    )
    repeated_lines = (
        page_lines.groupBy("host", "line").count().where(F.col("count") > 1)
    )

    size = F.col("size").cast("double")
    doc_freq = F.coalesce("count", F.lit(1))
    is_template = (
        (2 * doc_freq > F.col("n_pages")) & (size < _PARAGRAPH_CHARS)
    ).eqNullSafe(True)
    score = F.struct((size > 0) & ~is_template, size * size / doc_freq, "line")
    return (
        lookup_join(
            lines, lookup_join(repeated_lines, page_counts, ["host"]), ["host", "line"]
        )
        .groupBy(_CONTENT_KEY)
        .agg(F.max_by("line", score).alias("key_line"))
    )


def _find_template_lines(keyed_pages: DataFrame) -> DataFrame:
    """Return the ``template`` line indices of each distinct page, omitting pages with none."""
    first_page_lines = F.min_by("outline.lines", F.struct("path", "content")).alias(
        "lines"
    )
    canonical_pages = keyed_pages.groupBy(_ARTICLE_KEY).agg(
        F.min("path").alias("path"), first_page_lines
    )
    numbered = number_rows(canonical_pages, ["host", "path", "key_line"], "number")
    adjacent_number = F.explode(F.array(F.col("number") - 1, F.col("number") + 1))
    neighbour_lines = (
        numbered.select("host", "lines", adjacent_number.alias("number"))
        .groupBy("host", "number")
        .agg(F.collect_list("lines").alias("neighbours"))
    )
    article_neighbours = numbered.join(neighbour_lines, ["host", "number"]).select(
        *_ARTICLE_KEY, "neighbours"
    )

    # Marked nondeterministic so Spark does not evaluate the UDF a second time for the filter.
    shared_lines_udf = make_row_udf(
        _find_shared_lines, "array<int>"
    ).asNondeterministic()
    return (
        lookup_join(keyed_pages, article_neighbours, _ARTICLE_KEY, "inner")
        .select(
            *_CONTENT_KEY, shared_lines_udf("outline", "neighbours").alias("template")
        )
        .where(F.size("template") > 0)
    )


def _build_outline(html: bytes) -> dict[str, list]:
    lines = parse_html_lines(html.decode(errors="replace"))
    keys = (line.slot or line.text for line in lines)
    # Lines with a slot align regardless of their text, so they cannot identify duplicate pages.
    return {
        "lines": [xxhash.xxh3_64_intdigest(key.encode()) - 2**63 for key in keys],
        "sizes": [0 if line.slot else len(line.text) for line in lines],
        "is_marked_prose": [line.is_marked_prose for line in lines],
    }


def _find_shared_lines(
    outline: dict[str, list], neighbours: list[list[int]]
) -> list[int]:
    lcs_indices = (
        set(find_lcs_indices(outline["lines"], neighbour)) for neighbour in neighbours
    )
    shared_indices = set.intersection(*lcs_indices)
    return sorted(i for i in shared_indices if not outline["is_marked_prose"][i])


def _strip_template_lines(html: bytes, template: list[int] | None) -> str:
    template_indices = set(template or ())
    lines = enumerate(parse_html_lines(html.decode(errors="replace")))
    return "\n\n".join(line.text for i, line in lines if i not in template_indices)
