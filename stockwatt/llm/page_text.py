"""Extract the main text of web pages by diffing each page against its nearest neighbour by URL.

Pages on the same host share a template, and those with similar paths share the most of it. Pages
are therefore sorted by path within each host, each is aligned line by line with the nearest page
that differs (its reference page), and the longest common subsequence of lines is removed.
Consecutive duplicates and versions of the same path form a run, which the search skips in a single
step regardless of its length.

Diffing misses boilerplate that varies between pages, such as ads and comments, and would remove a
paragraph quoted by both articles. Semantic markup therefore takes precedence: elements marked as
boilerplate are removed, and the paragraphs of a marked article are kept.

Only line hashes are sorted, using range partitions that can split a large host. The line text is
shuffled at most once, and not at all if the list of deletions is small enough to broadcast.
"""

from collections.abc import Iterator
from functools import partial
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockwatt.llm.batches import map_rows, with_struct_fields
from stockwatt.llm.documents import sanitize_text
from stockwatt.llm.kernels.alignment import longest_common_subsequence
from stockwatt.llm.kernels.markup import extract_page_lines
from stockwatt.operators.joins import join_large_lookup, union_all
from stockwatt.operators.ordered import (
    BLOCK_COLUMN,
    assign_range_blocks,
    with_running_sums,
    block_window,
)
from stockwatt.session import materialize_as_table

DUPLICATE_THRESHOLD = 0.9
URL_PATTERN = r"^\s*(?:[a-zA-Z][\w+.-]*:)?//(?:[^/?#]*@)?([^/?#]*)([^#]*)"
LINES_SCHEMA = "lines array<string>, vouched array<int>"
PAGE_SORT_KEYS = ("own.path", "page")
SEARCH_GROWTH_FACTOR = 8


def extract_main_text(
    pages: DataFrame, copy_share: float = DUPLICATE_THRESHOLD
) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` extracted from each row's full ``html``.

    HTML entities are decoded, whitespace is collapsed, and lines are joined with a space. The
    nearest neighbour is the one with the longest common path prefix; ties go to the earlier page.
    A neighbour containing at least ``copy_share`` of a page's text is a duplicate and cannot be its
    reference page, nor can an empty page or another version of the same URL. The search skips any
    number of these. An article so short that the template makes up ``copy_share`` of its page is
    indistinguishable from a duplicate, so its template is not removed.

    Null or empty pages produce empty text. Pages with no host or no reference page are cleaned
    using markup alone. Duplicate rows are all returned, regardless of id. Other columns are ignored,
    and empty input returns no rows.
    """
    key = F.struct("page_id", F.xxhash64("url", "html").alias("content"))
    keyed = pages.select("page_id", "url", "html", key.alias("page"))
    parsed = with_struct_fields(
        keyed, map_rows(_parse_pages, LINES_SCHEMA, sanitize_text("html"))
    )
    host, path = (
        F.regexp_extract(sanitize_text("url"), URL_PATTERN, group) for group in (1, 2)
    )
    outline = F.struct(
        path.alias("path"),
        F.transform("lines", lambda line: F.xxhash64(line)).alias("hashes"),
        F.transform("lines", lambda line: F.length(line)).alias("sizes"),
    )
    outlines = parsed.filter(F.size("lines") > 0).select(
        F.lower(host).alias("host"),
        "page",
        outline.alias("own"),
        (F.size("vouched") == F.size("lines")).alias("settled"),
    )
    page_runs = _assign_runs(
        materialize_as_table(outlines.filter("host != ''")), copy_share
    )
    references = union_all(_find_reference_pages(page_runs, copy_share))
    template_lines = F.min_by("shared", F.struct(-F.col("nearness"), "side")).alias(
        "shared"
    )
    templates = materialize_as_table(
        references.groupBy("page").agg(template_lines).filter(F.size("shared") > 0)
    )

    drop_indices = F.array_except(F.coalesce("shared", F.array()), "vouched")
    keep_indices = F.array_except(
        F.transform("lines", lambda _, index: index), drop_indices
    )
    text = F.array_join(
        F.transform(keep_indices, lambda index: F.col("lines")[index]), " "
    )
    return parsed.join(templates, "page", "left").select(
        "page_id", "url", text.alias("text")
    )


def _assign_runs(outlines: DataFrame, copy_share: float) -> DataFrame:
    """Assign each distinct page a ``run`` number within its host."""
    run_start = map_rows(
        partial(_flag_run_starts, copy_share), "opens int", "own", "before"
    )
    flagged = materialize_as_table(
        with_struct_fields(_with_previous_outline(outlines), run_start).drop("before")
    )
    return materialize_as_table(
        with_running_sums(flagged, ["host"], PAGE_SORT_KEYS, run="opens").drop("opens")
    )


def _with_previous_outline(outlines: DataFrame) -> DataFrame:
    """Add ``before``, the outline of the previous page on the same host, to each distinct page.

    The first page of each range is resolved by a second window over only the first and last pages
    of all ranges. A host has at most two such boundary pages per partition.
    """
    local_window = block_window(["host"], PAGE_SORT_KEYS)
    host_window = Window.partitionBy("host").orderBy(*PAGE_SORT_KEYS)
    blocks = assign_range_blocks(outlines.distinct(), ["host"], PAGE_SORT_KEYS)
    window_columns = {
        "before": F.lag("own").over(local_window),
        "last": F.lead("page").over(local_window).isNull(),
    }
    paired = materialize_as_table(blocks.withColumns(window_columns)).drop(BLOCK_COLUMN)
    is_boundary = F.col("before").isNull() | F.col("last")
    boundary_pages = paired.filter(is_boundary).withColumn(
        "before", F.coalesce("before", F.lag("own").over(host_window))
    )
    return paired.filter(~is_boundary).unionByName(boundary_pages).drop("last")


def _find_reference_pages(
    page_runs: DataFrame, copy_share: float
) -> Iterator[DataFrame]:
    """Yield the ``shared`` lines and ``nearness`` of each page's first reference page per ``side``.

    Each run is represented by the endpoint closest to the page being matched. Each pass multiplies
    the search distance by ``SEARCH_GROWTH_FACTOR`` until the host is exhausted. Pages fully
    classified by their markup need no further passes.
    """
    member = F.struct(*PAGE_SORT_KEYS, "own")
    run_bounds = page_runs.groupBy("host", "run").agg(
        F.min(member).alias("a"), F.max(member).alias("z")
    )
    outline_by_side = F.create_map(F.lit(-1), "z.own", F.lit(1), "a.own")
    endpoints = materialize_as_table(
        run_bounds.select(
            "host", "run", F.explode(outline_by_side).alias("side", "other")
        )
    )
    kernel = partial(_find_shared_lines, copy_share)
    reference = F.when(
        F.col("shared").isNotNull(), F.struct("step", "nearness", "shared")
    )
    page_sides = page_runs.withColumn("side", F.explode(F.array(F.lit(-1), F.lit(1))))
    pending, min_step, max_step = page_sides, 1, 1
    while True:
        probes = pending.withColumn(
            "step", F.explode(F.sequence(F.lit(min_step), F.lit(max_step)))
        )
        probes = probes.withColumn("run", F.col("run") + F.col("side") * F.col("step"))
        pairs = join_large_lookup(probes, endpoints, ["host", "run", "side"])
        results = materialize_as_table(
            with_struct_fields(
                pairs,
                map_rows(kernel, "shared array<int>, nearness int", "own", "other"),
            )
            .groupBy("page", "side", "settled")
            .agg(F.min(reference).alias("guide"), F.max("step").alias("reached"))
        )
        yield results.filter("guide IS NOT NULL").select("page", "side", "guide.*")
        unmatched = results.filter(
            f"guide IS NULL AND reached = {max_step} AND NOT settled"
        )
        if unmatched.isEmpty():
            return
        pending = materialize_as_table(
            page_sides.join(unmatched, ["page", "side"], "semi")
        )
        min_step = max_step + 1
        max_step = max_step * SEARCH_GROWTH_FACTOR


def _parse_pages(pages: pa.Array) -> tuple[list, list]:
    parsed = [extract_page_lines(page) for page in pages.to_pylist()]
    texts = [[line.text for line in lines] for lines in parsed]
    return texts, [
        [index for index, line in enumerate(lines) if line.vouched] for lines in parsed
    ]


def _flag_run_starts(
    copy_share: float, pages: pa.Array, previous: pa.Array
) -> tuple[list]:
    pairs = zip(pages.to_pylist(), previous.to_pylist(), strict=True)
    return (
        [
            int(not prev_page or not _is_same_run(copy_share, page, prev_page))
            for page, prev_page in pairs
        ],
    )


def _is_same_run(copy_share: float, left: dict, right: dict) -> bool:
    """Return whether two pages are versions of the same path or mutual duplicates."""
    templates = (
        _find_template_lines(copy_share, *pair)
        for pair in ((left, right), (right, left))
    )
    return all(lines is None for lines in templates)


def _find_shared_lines(
    copy_share: float, pages: pa.Array, others: pa.Array
) -> tuple[list, list]:
    pairs = list(zip(pages.to_pylist(), others.to_pylist(), strict=True))
    prefix_lengths = [
        len(commonprefix([page["path"], other["path"]])) for page, other in pairs
    ]
    return [_find_template_lines(copy_share, *pair) for pair in pairs], prefix_lengths


def _find_template_lines(
    copy_share: float, page: dict, other: dict
) -> list[int] | None:
    """Return the indices of lines shared with ``other``, or None for a duplicate or the same path."""
    if other["path"] == page["path"]:
        return None
    shared_indices = longest_common_subsequence(page["hashes"], other["hashes"])
    is_distinct = sum(
        page["sizes"][index] for index in shared_indices
    ) < copy_share * sum(page["sizes"])
    return shared_indices if is_distinct else None
