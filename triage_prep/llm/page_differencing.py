"""Extract the main text of web pages by diffing each page against those with the nearest URLs.

Pages that are adjacent in a host's URL order usually share a template. Their lines are aligned by
longest common subsequence (LCS), and the aligned lines are removed. The remaining lines are unique
to the page and are used to locate its article.

Markup is used to correct two failure modes of diffing: rotating menus and adverts look unique, and
paragraphs that two articles have in common look like boilerplate.

Pages are paired using compact outlines of a few bytes per line. Each host is split into small
chunks in URL order, so a large host never has to fit in a single task.
"""

from collections import Counter
from collections.abc import Sequence
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from triage_prep.functions.columns import with_column_evaluated_once
from triage_prep.llm.batches import apply_text_kernel
from triage_prep.llm.html_lines import FURNITURE, PROSE, TITLE, read_lines
from triage_prep.operators.joins import join_lookup
from triage_prep.operators.ordering import with_row_number

# Maximum reference pages to diff against, chosen from this many neighbours on each side.
MAX_REFERENCE_PAGES = 2

# Chunk size for pairing pages. Chunks overlap slightly to include neighbours across boundaries.
RUN_PAGES = 128

# Score multiplier for a container's text if it follows the title or is marked up as an article.
_ARTICLE_BONUS = 4

_URL_PATTERN = r"(?s)^(?:(?:[^:/?#]+:)?//)?(?:[^/?#@]*@)?([^/?#:]*)[^/?#]*([^#]*)"
_OUTLINE_DTYPE = np.dtype(
    [
        ("hash", "<u8"),
        ("chars", "<u4"),
        ("role", "u1"),
        ("container", "<u4"),
        ("in_article", "?"),
    ]
)
_PARSED_PAGE_TYPE = pa.struct({"lines": pa.string(), "outline": pa.binary()})
_LINE_SELECTION_TYPE = pa.struct({"kept": pa.list_(pa.int32()), "n_shared": pa.int32()})


def extract_main_text(
    pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html"
) -> DataFrame:
    """Return ``page_id``, ``url`` and the article ``text``, one block per line in page order.

    ``n_lines`` counts all lines of the page, and ``n_shared`` those shared with a reference page.

    ``text`` is empty if the page is null, empty or has no article. A page with no URL, or the only
    page on its host, has no reference pages and is extracted using markup alone. A page's
    duplicates are never used as its references. Ties on URL are broken by content. Returns one row
    per input row, including duplicates, so empty input gives empty output. Other columns are
    ignored.
    """
    url_or_empty = F.coalesce(F.col(url), F.lit(""))
    page = apply_text_kernel(_parse_pages, _PARSED_PAGE_TYPE, html)
    parsed = pages.select(
        F.col(page_id).alias("page_id"),
        F.col(url).alias("url"),
        F.lower(F.regexp_extract(url_or_empty, _URL_PATTERN, 1)).alias("host"),
        F.regexp_extract(url_or_empty, _URL_PATTERN, 2).alias("path"),
        page["lines"].alias("lines"),
        page["outline"].alias("outline"),
    )
    join_key = F.unhex(F.md5(F.concat(F.md5("host"), F.md5("outline")))).alias("key")

    by_outline = parsed.groupBy("host", "outline")
    outlines = by_outline.agg(F.min("path").alias("path"), F.count("*").alias("copies"))
    select_lines_udf = F.arrow_udf(
        _select_content_lines, "kept array<int>, n_shared int"
    )
    selection = select_lines_udf("page", "neighbours").alias("verdict")
    selections = _with_neighbours(outlines).select(join_key, "copies", selection)

    # Parsing twice is cheaper than materializing the text of every page.
    texts = parsed.select("page_id", "url", "lines", join_key)
    joined = join_lookup(texts, selections, ["key"], "left", row_counts="copies")
    content_lines = F.transform("verdict.kept", lambda index: F.col("lines")[index])
    return with_column_evaluated_once(joined, "lines", F.split("lines", "\n")).select(
        "page_id",
        "url",
        F.array_join(content_lines, "\n").alias("text"),
        (F.size("lines") - 1).alias("n_lines"),
        "verdict.n_shared",
    )


def longest_common_subsequence(left: Sequence[int], right: Sequence[int]) -> list[int]:
    """Return the indices in ``left`` of an LCS, using Hirschberg's linear-space algorithm."""
    common = set(left).intersection(right)
    indices = [i for i, line in enumerate(left) if line in common]
    left, right = [left[i] for i in indices], [line for line in right if line in common]
    right_iter = iter(right)
    if all(line in right_iter for line in left):
        return indices
    mid = len(left) // 2
    lengths = (
        _compute_lcs_lengths(left[:mid], right)
        + _compute_lcs_lengths(left[mid:][::-1], right[::-1])[::-1]
    )
    split_index = int(lengths.argmax())
    prefix_lcs = longest_common_subsequence(left[:mid], right[:split_index])
    suffix_lcs = longest_common_subsequence(left[mid:], right[split_index:])
    return [indices[i] for i in prefix_lcs] + [indices[mid + i] for i in suffix_lcs]


def _compute_lcs_lengths(left: Sequence[int], right: Sequence[int]) -> np.ndarray:
    """Return the LCS length between ``left`` and each prefix of ``right``."""
    right_array = np.array(right, np.uint64)
    row = np.zeros(len(right) + 1, np.int32)
    for line in left:
        row[1:] = np.maximum.accumulate(
            np.maximum(row[1:], row[:-1] + (right_array == line))
        )
    return row


def _with_neighbours(outlines: DataFrame) -> DataFrame:
    """Add a ``page`` struct and its same-host ``neighbours`` by URL order, nearest first."""
    ranked = with_row_number(outlines, ["host", "path", "outline"], "rank")
    chunk_ids = [
        F.floor((F.col("rank") + offset) / RUN_PAGES)
        for offset in (0, -MAX_REFERENCE_PAGES, MAX_REFERENCE_PAGES)
    ]
    chunked = ranked.withColumn("run", F.explode(F.array_distinct(F.array(*chunk_ids))))
    window = Window.partitionBy("run", "host").orderBy("rank")
    page = F.struct("path", "outline")
    offsets = [
        offset
        for distance in range(1, MAX_REFERENCE_PAGES + 1)
        for offset in (distance, -distance)
    ]
    neighbours = [
        F.lag(F.when(F.col("host") != "", page), offset).over(window)
        for offset in offsets
    ]
    paired = chunked.withColumns(
        {"page": page, "neighbours": F.array_compact(F.array(*neighbours))}
    )
    return paired.where(F.col("run") == chunk_ids[0])


def _parse_pages(pages: pa.Array) -> pa.Array:
    parsed = []
    for lines in map(read_lines, pages.to_pylist()):
        outline = [
            (xxhash.xxh64_intdigest(text.encode()), len(text), *rest)
            for text, *rest in lines
        ]
        # Boilerplate is aligned by hash and never output, so its text can be dropped.
        page_text = "".join(
            "\n" if line.role == FURNITURE else f"{line.text}\n" for line in lines
        )
        parsed.append((page_text, np.array(outline, _OUTLINE_DTYPE).tobytes()))
    return pa.array(parsed, _PARSED_PAGE_TYPE)


def _select_content_lines(pages: pa.Array, neighbours: pa.Array) -> pa.Array:
    selections = []
    for page, candidates in zip(pages, neighbours):
        page, candidates = page.as_py(), candidates.as_py()
        candidates.sort(
            key=lambda candidate: -len(commonprefix([page["path"], candidate["path"]]))
        )
        lines, *neighbour_outlines = (
            np.frombuffer(p["outline"], _OUTLINE_DTYPE) for p in [page, *candidates]
        )
        shared_masks = _mark_shared_lines(lines, neighbour_outlines)
        selections.append(
            (
                _select_article_lines(lines, shared_masks),
                int(shared_masks.any(axis=0).sum()),
            )
        )
    return pa.array(selections, _LINE_SELECTION_TYPE)


def _mark_shared_lines(
    lines: np.ndarray, neighbour_outlines: Sequence[np.ndarray]
) -> np.ndarray:
    """Return a boolean mask of aligned lines, with one row per reference page.

    Neighbours must be ordered nearest first. Duplicates are skipped, as they leave no content.
    """
    is_content = lines["role"] != FURNITURE
    hashes = lines["hash"].tolist()
    shared_masks = []
    for outline in neighbour_outlines:
        is_shared = np.zeros(len(lines), bool)
        is_shared[longest_common_subsequence(hashes, outline["hash"].tolist())] = True
        if (is_content & ~is_shared).any():
            shared_masks.append(is_shared)
        if len(shared_masks) == MAX_REFERENCE_PAGES:
            break
    return np.array(shared_masks, bool).reshape(len(shared_masks), len(lines))


def _select_article_lines(lines: np.ndarray, shares: np.ndarray) -> list[int]:
    """Drop shared and boilerplate lines; return indices of the rest in and around the main container."""
    is_unique = (lines["role"] != FURNITURE) & ~shares.any(axis=0)
    if not is_unique.any():
        return []
    in_main = lines["container"] == _find_main_container(lines[is_unique])
    # Main-container prose is content if it is marked up as an article or a reference page lacks it.
    is_article_prose = (
        in_main & (lines["role"] >= PROSE) & (lines["in_article"] | ~shares.all(axis=0))
    )
    is_candidate = is_unique | is_article_prose
    # Dropped lines split the page into segments. Comments and teasers fall in separate segments.
    segment_ids = np.cumsum(~is_candidate)
    first_segment, last_segment = segment_ids[in_main & is_candidate][[0, -1]]
    keep_mask = (
        is_candidate & (first_segment <= segment_ids) & (segment_ids <= last_segment)
    )
    if lines["in_article"][in_main].any():
        keep_mask &= in_main
    is_title = lines["role"] == TITLE
    if not (keep_mask & is_title).any():
        keep_mask[np.flatnonzero((is_unique & is_title)[: keep_mask.argmax()])[-1:]] = (
            True
        )
    return np.flatnonzero(keep_mask).tolist()


def _find_main_container(unique_lines: np.ndarray) -> int:
    """Return the container with the most page-specific text, weighted by ``_ARTICLE_BONUS``."""
    scores, titled_containers = Counter(), set()
    after_title = False
    for _, n_chars, role, container, in_article in unique_lines.tolist():
        scores[container] += n_chars * (_ARTICLE_BONUS if in_article else 1)
        if after_title:
            titled_containers.add(container)
        after_title = role == TITLE
    return max(
        scores,
        key=lambda key: scores[key]
        * (_ARTICLE_BONUS if key in titled_containers else 1),
    )
