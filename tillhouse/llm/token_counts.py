"""Maintain exact token counts incrementally as documents are edited, without re-encoding them in full.

``build_trees`` encodes every document once. Its output can be persisted, and ``apply_edits`` produces an updated
table by re-encoding only the affected segments. Use the same vocabulary for both.
"""

from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.llm.batches import map_texts
from tillhouse.llm.bpe import CachingEncoder, broadcast_encoder
from tillhouse.llm.segment_tree import DEFAULT_SEGMENT_BYTES, SegmentTree

_TREE_COLUMNS = ("segments", "char_sums", "token_sums")
_TREE_SCHEMA = "segments array<string>, char_sums array<int>, token_sums array<int>"
_EDIT_STATS_SCHEMA = "edits bigint, token_change bigint, reencoded_chars bigint"
_EDIT_COLUMNS = ("edit_no", "start", "removed", "inserted")
_ROWS_PER_BATCH = 256


def build_trees(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    segment_bytes: int = DEFAULT_SEGMENT_BYTES,
) -> DataFrame:
    """Return each row's ``doc_id`` and the segment tree of its ``text``. Null text is treated as empty."""
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)

    def build_batch(texts: list[bytes]) -> list[list]:
        trees = list(SegmentTree.of_texts(texts, encoder.value, segment_bytes))
        return [[getattr(tree, column) for tree in trees] for column in _TREE_COLUMNS]

    return map_texts(docs.select("doc_id", "text"), build_batch, _TREE_SCHEMA)


def token_count() -> Column:
    """Return the token count of a segment tree row, excluding special tokens."""
    return F.col("token_sums")[1].cast("bigint")


def current_text() -> Column:
    """Reconstruct the text of a segment tree row."""
    return F.array_join("segments", "")


def apply_edits(
    trees: DataFrame,
    edits: DataFrame,
    tokenizer_path: str | None = None,
    segment_bytes: int = DEFAULT_SEGMENT_BYTES,
) -> DataFrame:
    """Apply ``edits`` and return every row of ``trees`` with its edit count, ``token_change`` and ``reencoded_chars``.

    An edit replaces ``removed`` code points at the zero-based offset ``start`` of document ``doc_id`` with
    ``inserted``. Edits are applied sequentially in ``edit_no`` order, with nulls first and ties broken by the
    remaining columns. They are streamed, so there is no limit on the number of edits per document.

    Offsets are clamped to the text, and null ``removed`` and ``inserted`` values default to 0 and "". Duplicate edits
    are applied once; edits with a null start or an unknown document are ignored. Duplicate trees all receive the
    edits. If different texts share an id, only the first in lexicographic order is edited.
    """
    encoder = broadcast_encoder(trees.sparkSession, tokenizer_path)
    schema = StructType(
        [
            trees.schema["doc_id"],
            *StructType.fromDDL(f"{_TREE_SCHEMA}, {_EDIT_STATS_SCHEMA}"),
        ]
    )
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(offset, _ROWS_PER_BATCH)
            for batch in batches
            for offset in range(0, len(batch), _ROWS_PER_BATCH)
        )
        by_document = groupby(
            (row for chunk in chunks for row in chunk.to_pylist()), itemgetter("doc_id")
        )
        results = (
            result
            for _, rows in by_document
            for result in _apply_document_edits(rows, encoder.value, segment_bytes)
        )
        while output_rows := list(islice(results, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(output_rows, arrow_schema)

    valid_edits = edits.select("doc_id", *_EDIT_COLUMNS).dropna(
        subset=["doc_id", "start"]
    )
    combined_df = trees.select("doc_id", *_TREE_COLUMNS).unionByName(
        valid_edits, allowMissingColumns=True
    )
    null_key_salt = F.when(F.col("doc_id").isNull(), F.xxhash64("segments"))
    sorted_df = combined_df.repartition("doc_id", null_key_salt).sortWithinPartitions(
        "doc_id", F.col("segments").asc_nulls_last(), *_EDIT_COLUMNS
    )
    return sorted_df.mapInArrow(process_partition, schema)


def _apply_document_edits(
    rows: Iterable[dict], encoder: CachingEncoder, segment_bytes: int
) -> Iterator[dict]:
    """Yield the output rows for one document id. ``rows`` must contain its trees followed by its edits."""
    zero_stats = {"edits": 0, "token_change": 0, "reencoded_chars": 0}
    tree, result, num_copies = None, {}, 0
    for row, duplicates in groupby(rows):
        if row["segments"] is None:
            if tree is not None:
                previous_count = tree.tokens
                edit = (row["start"], row["removed"] or 0, row["inserted"] or "")
                result["reencoded_chars"] += tree.replace(*edit, encoder, segment_bytes)
                result["token_change"] += tree.tokens - previous_count
                result["edits"] += 1
        elif tree is None:
            result = row | zero_stats
            num_copies = sum(1 for _ in duplicates)
            tree = SegmentTree(*(row[column] for column in _TREE_COLUMNS))
        else:
            yield from (conflicting_row | zero_stats for conflicting_row in duplicates)
    for _ in range(num_copies):
        yield result | vars(tree)
