"""Deduplicate repeated runs of lines across the whole corpus, entirely within the JVM.

Documents are ordered by id, nulls last. Text is split on line feeds, and lines are compared by a 96-bit hash after
trimming leading and trailing whitespace. The first occurrence of a line is never deleted.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.documents import document_key, unique_column_name
from tillhouse.llm.suffix_array import SuffixArray
from tillhouse.operators.grouping import top_per_group
from tillhouse.operators.joins import broadcast_keys_if_small, merge_join
from tillhouse.operators.running import with_running_totals
from tillhouse.workspace import materialize

DEFAULT_MIN_LINES = 2
DEFAULT_MIN_CHARS = 100
DEFAULT_MIN_OCCURRENCES = 10


@dataclass(frozen=True)
class _LineIndex:
    """Line hashes for all documents and for the deduplicated ``originals``, plus a suffix array over the latter."""

    sequences: DataFrame
    originals: DataFrame
    suffixes: SuffixArray

    @classmethod
    def build(cls, docs: DataFrame) -> "_LineIndex":
        symbols = F.transform(
            F.transform(F.split("text", "\n"), _trim_line), _hash_symbol
        ).alias("symbols")
        sequences = materialize(
            docs.filter(F.col("text").isNotNull()).select(document_key(docs), symbols),
            "sequences",
        )

        # A duplicate document is a single run and adds nothing to the search, so index only the first occurrence.
        order_by = [F.col("key.doc_id").asc_nulls_last(), "key.digest"]
        padded_length = F.size("symbols") + 1
        deduplicated = top_per_group(sequences, ["symbols"], order_by, 1, "place")
        with_totals = with_running_totals(
            deduplicated, order_by, {"room": padded_length}
        )
        start = (F.col("running_room") - padded_length).alias("start")
        originals = materialize(with_totals.select("key", "symbols", start), "lines")

        lines = originals.select(
            "start", F.posexplode("symbols").alias("offset", "symbol")
        )
        return cls(
            sequences,
            originals,
            SuffixArray.build(lines.withColumn("position", F.expr("start + offset"))),
        )

    def runs(self) -> DataFrame:
        """Return the rows of ``find_repeated_runs``, with a ``whole`` flag for full-document duplicates."""
        documents = self.sequences.selectExpr(
            "key", "0 as first_line", "size(symbols) as lines", "true as whole"
        )
        duplicates = merge_join(documents.distinct(), self.originals, "key", "anti")
        # A suffix is a non-first child of only one LCP interval: that of its longest match with an earlier suffix.
        repeats = self.suffixes.intervals().filter("position > first")
        maximal_runs = repeats.groupBy(
            F.expr("position - offset as start"), F.expr("offset + lcp as end")
        ).agg(
            F.min("offset").alias("first_line"),
            F.max("lcp").alias("lines"),
            F.lit(False).alias("whole"),
        )
        return (
            merge_join(maximal_runs, self.originals, "start")
            .select(*duplicates.columns)
            .unionByName(duplicates)
        )

    def counted_lines(self) -> DataFrame:
        """Return each duplicate line in ``originals`` as a single-line run, with its corpus-wide ``occurrences``.

        Maximal runs cannot provide this count: a run may pair a frequent line with a blank one that rarely follows it.
        """
        content_hash = _hash_symbol(F.col("symbols")).alias("content")
        doc_counts = self.sequences.groupBy(content_hash).agg(
            F.count_distinct("key").alias("documents")
        )
        source_docs = merge_join(
            self.originals.select("key", "start", content_hash), doc_counts, "content"
        ).drop("content")
        repeated = self.suffixes.levels[0].suffixes.selectExpr(
            "rank", "offset", "position - offset as start"
        )
        lines = materialize(merge_join(repeated, source_docs, "start"), "repeats")
        position = F.col("start") + F.col("offset")
        counts = lines.groupBy("rank").agg(
            F.sum("documents").alias("occurrences"), F.min(position).alias("first")
        )
        # Materializing the counts forces a new shuffle, so Spark can split join partitions skewed by a frequent line.
        duplicates = merge_join(lines, materialize(counts, "counts"), "rank").filter(
            position > F.col("first")
        )
        return duplicates.selectExpr(
            "key", "offset as first_line", "1 as lines", "occurrences"
        )


def find_repeated_runs(docs: DataFrame) -> DataFrame:
    """Return the maximal runs of lines that also start at an earlier position, in the same or another document.

    Each row has the document ``key``, the run's zero-based ``first_line`` and its length in ``lines``. Runs may
    overlap, but none contains another.
    """
    return _LineIndex.build(docs).runs().drop("whole")


def delete_repeated_lines(
    docs: DataFrame,
    min_lines: int = DEFAULT_MIN_LINES,
    min_chars: int = DEFAULT_MIN_CHARS,
    min_occurrences: int = DEFAULT_MIN_OCCURRENCES,
) -> DataFrame:
    """Remove duplicate runs of lines from each row's ``text`` and add a ``deleted_lines`` count.

    The first occurrence is always kept. A duplicate run is removed if it has at least ``min_lines`` non-blank lines
    or ``min_chars`` characters. A shorter line may repeat by chance, so its corpus frequency decides: a non-blank
    line is removed if it occurs at least ``min_occurrences`` times, or if its duplicates total at least
    ``min_chars`` characters. A full-document duplicate is emptied regardless of length.

    Null text stays null, and rows with the same id and text count as one document and get the same result. Other
    columns pass through unchanged, except that an existing ``deleted_lines`` column is overwritten.
    """
    index = _LineIndex.build(docs)
    runs = index.runs().withColumn("occurrences", F.lit(0))
    runs = runs.unionByName(index.counted_lines().withColumn("whole", F.lit(False)))
    run = F.struct(
        (F.col("first_line") + 1).alias("first"), "lines", "whole", "occurrences"
    )
    runs_by_doc = broadcast_keys_if_small(
        materialize(runs.groupBy("key").agg(F.collect_list(run).alias("runs")), "runs")
    )
    lines_col = unique_column_name(docs, "lines")
    deleted_col = unique_column_name(docs, "deleted")

    def should_delete(run: Column) -> Column:
        lengths = F.transform(
            F.slice(lines_col, run["first"], run["lines"]),
            lambda line: F.length(_trim_line(line)),
        )
        num_chars = F.aggregate(lengths, F.lit(0), lambda acc, length: acc + length)
        is_long = (F.size(F.array_remove(lengths, 0)) >= min_lines) | (
            num_chars >= min_chars
        )
        is_frequent = (run["occurrences"] >= min_occurrences) | (
            (run["occurrences"] - 1) * num_chars >= min_chars
        )
        return run["whole"] | is_long | (is_frequent & (num_chars > 0))

    def get_line_numbers(run: Column) -> Column:
        return F.sequence(run["first"], run["first"] + run["lines"] - 1)

    marked = (
        docs.join(runs_by_doc, document_key(docs) == runs_by_doc["key"], "left")
        .select(
            docs["*"], F.coalesce(runs_by_doc["runs"], F.array()).alias(deleted_col)
        )
        .withColumn(lines_col, F.split("text", "\n"))
        .withColumn(
            deleted_col,
            F.array_distinct(
                F.flatten(
                    F.transform(F.filter(deleted_col, should_delete), get_line_numbers)
                )
            ),
        )
    )
    retained_line_numbers = F.array_except(
        F.sequence(F.lit(1), F.size(lines_col)), deleted_col
    )
    retained_text = F.array_join(
        F.transform(
            retained_line_numbers, lambda number: F.element_at(lines_col, number)
        ),
        "\n",
    )
    text = F.when(F.size(deleted_col) > 0, retained_text).otherwise(F.col("text"))
    return marked.withColumns(
        {"text": text, "deleted_lines": F.size(deleted_col)}
    ).drop(lines_col, deleted_col)


def _hash_symbol(value: Column) -> Column:
    return F.struct(F.xxhash64(value).alias("hash"), F.hash(value).alias("check"))


def _trim_line(line: Column) -> Column:
    return F.btrim(line, F.lit(" \t\r"))
