"""Pack documents into as few training sequences as possible, splitting only those that exceed the capacity.

Spark tokenizes and splits the documents and builds a histogram of piece lengths. ``packing_plan`` turns that
histogram into patterns, and each piece is then assigned a slot by its rank among pieces of the same length.
"""

from collections import Counter
from collections.abc import Iterator
from itertools import groupby, pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import map_texts
from tillhouse.llm.bpe import ID_TYPE, broadcast_encoder
from tillhouse.llm.packing_plan import Pattern, plan_patterns
from tillhouse.operators.running import with_running_totals
from tillhouse.sources.tables import create_dataframe
from tillhouse.workspace import materialize

DEFAULT_CAPACITY = 1024
DEFAULT_END_ID = 2

_SLOTS_SCHEMA = "length bigint, slots struct<first: bigint, last: bigint, times: int, sequence_id: bigint, offset: bigint>"


def split_into_pieces(
    docs: DataFrame,
    capacity: int = DEFAULT_CAPACITY,
    end_id: int = DEFAULT_END_ID,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenize and split documents, returning ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` per piece.

    ``ids`` holds little-endian 32-bit token ids. Each document is its tokenized ``text`` followed by ``end_id``,
    so a null or empty text yields one piece of length 1. A document longer than ``capacity`` is split into
    full-length pieces, except that the first may be shorter. Rows are split independently, including duplicates
    and rows with a null id.
    """
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)
    end_token = end_id.to_bytes(ID_TYPE.itemsize, "little")
    capacity_bytes = capacity * ID_TYPE.itemsize

    def split_batch(texts: list[bytes]) -> list[list]:
        encoded = encoder.value.encode(texts)
        pieces = []
        for doc_start, doc_end in pairwise(
            encoded.first_id[encoded.first_chunk].tolist()
        ):
            ids = encoded.ids[doc_start:doc_end].tobytes() + end_token
            bounds = [
                0,
                *range(
                    len(ids) % capacity_bytes or capacity_bytes,
                    len(ids) + 1,
                    capacity_bytes,
                ),
            ]
            pieces.append(
                [
                    (start // ID_TYPE.itemsize, ids[start:stop])
                    for start, stop in pairwise(bounds)
                ]
            )
        return [pieces]

    split_docs = map_texts(
        docs.select("doc_id", "text"),
        split_batch,
        "pieces array<struct<start: bigint, ids: binary>>",
    )
    length = (F.octet_length("cut.ids") / ID_TYPE.itemsize).cast("bigint")
    return split_docs.select(
        "doc_id", F.posexplode("pieces").alias("piece", "cut")
    ).select("doc_id", "piece", "cut.start", length.alias("length"), "cut.ids")


def assign_pieces_to_sequences(
    pieces: DataFrame, capacity: int = DEFAULT_CAPACITY
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``, filling each sequence contiguously from 0.

    Pieces of equal ``length`` are assigned in order of ``doc_id`` and ``piece``. Any previous assignment is
    replaced, and other columns are preserved. Raises ``ValueError`` if a length is null or outside 1 to ``capacity``.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"), "pieces")
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(pieces.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces do not have a length of 1 to {capacity}"
        )
    slots = create_dataframe(
        pieces.sparkSession,
        _generate_slots(plan_patterns(histogram, capacity)),
        _SLOTS_SCHEMA,
    )

    wrapped = pieces.select("length", F.struct("*").alias("row"))
    numbered = with_running_totals(
        wrapped, ["row.doc_id", "row.piece"], {"pieces": F.lit(1)}, within=["length"]
    )
    # Safe to broadcast: the plan has at most a few hundred entries per length, regardless of the number of pieces.
    matched = numbered.join(F.broadcast(slots), "length").filter(
        "running_pieces between slots.first and slots.last"
    )
    return matched.selectExpr(
        "row.*",
        "slots.sequence_id + (running_pieces - slots.first) div slots.times as sequence_id",
        "slots.offset + (running_pieces - slots.first) % slots.times * length as offset",
    )


def _generate_slots(plan: Counter[Pattern]) -> Iterator[tuple]:
    """Yield the range of 1-based piece ranks assigned to each length in each pattern."""
    assigned: Counter[int] = Counter()
    sequence_id = 0
    for pattern, num_sequences in sorted(plan.items(), reverse=True):
        offset = 0
        for length, run in groupby(pattern):
            repeats = len(list(run))
            yield length, (
                assigned[length] + 1,
                assigned[length] + num_sequences * repeats,
                repeats,
                sequence_id,
                offset,
            )
            assigned[length] += num_sequences * repeats
            offset += repeats * length
        sequence_id += num_sequences


def assemble_sequences(assigned_pieces: DataFrame) -> DataFrame:
    """Concatenate each sequence's ``ids``, and list the ``doc_ids`` and ``offsets`` of its pieces for attention masks."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        assigned_pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .withColumns(
            {
                "ids": token_ids,
                "doc_ids": F.col("pieces.doc_id"),
                "offsets": F.col("pieces.offset"),
            }
        )
        .drop("pieces")
    )


def packing_manifest(
    docs: DataFrame, capacity: int = DEFAULT_CAPACITY, tokenizer_path: str | None = None
) -> DataFrame:
    """Split ``docs`` into pieces and assign them to sequences, replacing ``ids`` with the checksum ``ids_crc32``."""
    pieces = split_into_pieces(docs, capacity, tokenizer_path=tokenizer_path)
    return assign_pieces_to_sequences(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity
    )
