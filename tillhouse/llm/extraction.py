"""Extract the main text of web pages by diffing each page against the page with the closest URL.

Pages on a site share a template, and a longer common path prefix means more of the template is shared. Sorting a
host's paths puts every page next to its nearest neighbour. The sort carries only line hashes and uses evenly sized
range partitions, so a skewed host is spread over as many tasks as it needs.

A duplicate page gives no information about the template, so the search skips to the next non-duplicate. Adjacent
addresses with the same content form a run, which is skipped in one step and needs only one search for all its pages.
"""

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.batches import map_texts
from tillhouse.llm.html_lines import extract_text_lines
from tillhouse.llm.main_text import find_content_indices, main_text, find_shared_lines
from tillhouse.operators.grouping import union_all
from tillhouse.operators.joins import merge_join
from tillhouse.operators.running import with_running_totals
from tillhouse.workspace import materialize

# Group 1 captures the host; group 2 captures the path and query string.
_URL_PATTERN = (
    r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#]*)/?([^#]*)"
)
_SEARCH_RANGE_GROWTH_FACTOR = 8


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` of every row, with text blocks joined by a single space.

    A null or empty ``html`` yields empty text. A page with no host, or whose host has no other path, has no
    neighbour and is extracted from its markup alone. Duplicate rows and rows with the same URL are not neighbours.
    Pages that contain all of a page's content are also skipped as its neighbours, however many are adjacent.
    """
    keyed = pages.select(
        "page_id", "url", "html", F.xxhash64("page_id", "url", "html").alias("page")
    )
    shared_lines = materialize(
        _find_shared_lines(_build_page_signatures(keyed)), "shared"
    )
    schema = keyed.select("page_id", "url", F.col("html").alias("text")).schema

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = (
                main_text(
                    extract_text_lines(html.as_py() or ""),
                    set(shared_indices.as_py() or ()),
                )
                for html, shared_indices in zip(batch["html"], batch["shared"])
            )
            yield batch.select(["page_id", "url"]).append_column(
                "text", pa.array(texts, pa.string())
            )

    joined = keyed.join(shared_lines, "page", "left").withColumn(
        "html", F.make_valid_utf8("html")
    )
    return joined.mapInArrow(extract_batches, schema)


def _build_page_signatures(pages: DataFrame) -> DataFrame:
    """Return the ``address``, hashed ``lines`` and ``content`` line indices of each page that has a host.

    The ``wording`` column holds the hashes at those indices.
    """

    def compute_signatures(documents: list[bytes]) -> list[list]:
        parsed = [extract_text_lines(document.decode()) for document in documents]
        hashes = [
            [zlib.crc32(line.text.encode()) - 2**31 for line in lines]
            for lines in parsed
        ]
        return [hashes, [find_content_indices(lines) for lines in parsed]]

    host = F.lower(F.regexp_extract("url", _URL_PATTERN, 1))
    path = F.split(F.regexp_extract("url", _URL_PATTERN, 2), "/")
    pages_with_host = pages.filter(host != "").select(
        "page", F.concat(F.array(host), path).alias("address"), "html"
    )
    signatures = map_texts(
        pages_with_host,
        compute_signatures,
        "lines array<int>, content array<int>",
        column="html",
    )
    content_hashes = F.transform("content", lambda index: F.get("lines", index))
    return materialize(
        signatures.filter(F.size("lines") > 0).withColumn("wording", content_hashes),
        "outlines",
    )


def _find_shared_lines(signatures: DataFrame) -> DataFrame:
    """Return the ``shared`` line indices of each ``page``, omitting pages with no shared lines."""

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shared_indices = (
                sorted(
                    find_shared_lines(
                        lines.as_py(),
                        content.as_py(),
                        [tuple(page.values()) for page in nearby.as_py()],
                    )
                )
                for lines, content, nearby in zip(
                    batch["lines"], batch["content"], batch["neighbours"]
                )
            )
            yield batch.select(["page"]).append_column(
                "shared", pa.array(shared_indices, pa.list_(pa.int32()))
            )

    def with_prefix_length(other: Column) -> Column:
        segment_matches = F.zip_with(
            "address", other["address"], lambda left, right: left.eqNullSafe(right)
        )
        prefix_length = (
            F.array_position(F.array_append(segment_matches, False), False) - 1
        )
        return F.struct(prefix_length.alias("nearness"), other["lines"].alias("lines"))

    neighbours = F.transform("around", with_prefix_length).alias("neighbours")
    paired = _with_neighbours(signatures).select("page", "lines", "content", neighbours)
    return (
        paired.mapInArrow(compare_batches, "page bigint, shared array<int>")
        .filter(F.size("shared") > 0)
        .distinct()
    )


def _with_neighbours(signatures: DataFrame) -> DataFrame:
    """Return the signatures that have content, with the nearest non-duplicate page on each side in ``around``."""
    adjacent = materialize(_find_adjacent_pages(signatures), "adjacent")
    paired = merge_join(signatures.filter(F.size("content") > 0), adjacent, "address")
    has_duplicate = F.exists("around", _is_duplicate)
    unresolved = materialize(paired.filter(has_duplicate), "blocked")
    if unresolved.isEmpty():
        return paired

    run_start_flags = adjacent.selectExpr(
        "address", "int(not exists(around, one -> one.side < 0 and one.alike)) as opens"
    )
    numbered = with_running_totals(
        run_start_flags, ["address"], {"opens": F.col("opens")}
    )
    runs = materialize(
        numbered.selectExpr("address", "address[0] as host", "running_opens as run"),
        "runs",
    )

    def explode_neighbours(df: DataFrame) -> DataFrame:
        """Return one row per neighbour. ``step`` is the run number, signed so that it increases towards ``side``."""
        exploded = df.withColumn("other", F.explode("around"))
        return exploded.withColumns(
            {"side": F.col("other.side"), "step": F.expr("other.side * run")}
        )

    run_boundaries = explode_neighbours(merge_join(adjacent, runs, "address")).filter(
        "not other.alike"
    )
    with_run = merge_join(unresolved, runs, "address")
    replacements = _find_non_duplicate_neighbours(
        explode_neighbours(with_run)
        .filter(_is_duplicate(F.col("other")))
        .select("run", "wording", "host", "side", "step")
        .distinct(),
        materialize(run_boundaries.select("host", "side", "step", "other"), "exits"),
    )
    neighbours = F.concat(
        F.filter("around", lambda other: ~_is_duplicate(other)),
        F.coalesce("further", F.array()),
    )
    resolved = merge_join(
        with_run, replacements, ["run", "wording"], "left"
    ).withColumn("around", neighbours)
    return paired.filter(~has_duplicate).unionByName(
        materialize(resolved.select(*paired.columns), "freed")
    )


def _find_adjacent_pages(signatures: DataFrame) -> DataFrame:
    """For each ``address``, list the previous (``side`` -1) and next (``side`` 1) page on its host in ``around``.

    Each entry has the neighbour's ``address`` and ``lines``, and an ``alike`` flag that marks identical content.
    """
    representative = F.max(
        F.struct("lines", F.xxhash64("wording").alias("digest"))
    ).alias("chosen")
    deduplicated = (
        signatures.groupBy("address").agg(representative).select("address", "chosen.*")
    )
    # Range boundaries are sampled, so materialize the partitions before reading them twice.
    partitioned = materialize(
        deduplicated.repartitionByRange("address").withColumn(
            "block", F.spark_partition_id()
        ),
        "paths",
    )
    page = F.struct("address", "lines", "digest")
    bounds = partitioned.groupBy("block").agg(
        F.min(page).alias("first"), F.max(page).alias("last")
    )
    overlap_rows = bounds.selectExpr(
        "stack(2, block - 1, first, block + 1, last) as (block, page)", "true as lent"
    )
    padded = partitioned.select(
        "block", page.alias("page"), F.lit(False).alias("lent")
    ).unionByName(overlap_rows)

    def build_neighbour(column: str, side: int) -> Column:
        same_content = F.col(f"{column}.digest") == F.col("page.digest")
        return F.struct(
            F.lit(side).alias("side"),
            f"{column}.address",
            f"{column}.lines",
            same_content.alias("alike"),
        )

    window = Window.partitionBy("block").orderBy("page.address")
    neighbours = F.array(build_neighbour("before", -1), build_neighbour("after", 1))
    same_host_neighbours = F.filter(
        neighbours, lambda other: other["address"][0] == F.col("page.address")[0]
    )
    return (
        padded.withColumns(
            {"before": F.lag("page").over(window), "after": F.lead("page").over(window)}
        )
        .filter("not lent")
        .select("page.address", same_host_neighbours.alias("around"))
    )


def _find_non_duplicate_neighbours(
    pending: DataFrame, run_boundaries: DataFrame
) -> DataFrame:
    """For each ``run`` and ``wording``, list the first non-duplicate page on each pending side in ``further``.

    ``run_boundaries`` holds the ``other`` page just past each end of every run. Each iteration widens the search
    range, up to the end of the host. A range ends at a multiple of its size, so that searches for the same content
    converge and continue as a single search.
    """
    search_keys = ["wording", "host", "side", "first"]
    results = []
    range_size = 1
    while not results or not pending.isEmpty():
        last_step = F.expr(f"step - pmod(step, {range_size}) + {range_size - 1}")
        pending = pending.withColumn("last", last_step).withColumnRenamed(
            "step", "first"
        )
        steps = (
            pending.select(*search_keys, "last")
            .distinct()
            .withColumn("step", F.explode(F.sequence("first", "last")))
        )
        nearest = F.min(
            F.when(~_is_duplicate(F.col("other")), F.struct("step", "other"))
        )["other"]
        candidates = merge_join(steps, run_boundaries, ["host", "side", "step"])
        outcomes = candidates.groupBy(*search_keys).agg(
            nearest.alias("other"), F.max("step").alias("reached")
        )
        searched = materialize(merge_join(pending, outcomes, search_keys), "tried")
        results.append(
            searched.filter("other is not null").select("run", "wording", "other")
        )
        unfinished = searched.filter("other is null and reached = last")
        pending = unfinished.selectExpr(
            "run", "wording", "host", "side", "last + 1 as step"
        )
        range_size *= _SEARCH_RANGE_GROWTH_FACTOR
    return materialize(
        union_all(results)
        .groupBy("run", "wording")
        .agg(F.collect_list("other").alias("further")),
        "further",
    )


def _is_duplicate(other: Column) -> Column:
    """Return whether the row's content hashes (``wording``) are a subsequence of the ``other`` page's lines."""

    def advance_match(match_count: Column, line_hash: Column) -> Column:
        return match_count + F.get("wording", match_count).eqNullSafe(line_hash).cast(
            "int"
        )

    return F.aggregate(other["lines"], F.lit(0), advance_match) == F.size("wording")
