"""Near-duplicate detection and removal based on the Hamming distance between SimHash fingerprints."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tillhouse.llm.batches import map_texts
from tillhouse.llm.covering import DEFAULT_BUCKET_SIZE, find_spanning_edges
from tillhouse.llm.documents import document_key, one_row_each, without
from tillhouse.llm.simhash import compute_fingerprint
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import label_join
from tillhouse.workspace import materialize

DEFAULT_SHINGLE_WORDS = 4
DEFAULT_RADIUS = 4

_SEED = 42


def fingerprint(text: bytes, shingle_words: int = DEFAULT_SHINGLE_WORDS) -> int:
    """Compute the unsigned SimHash of a UTF-8 text from the XXH64 hashes of its shingles, including repeats.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than ``shingle_words``
    words is treated as a single shingle, and a text with no words has fingerprint 0.
    """
    normalized = b" ".join(text.lower().split())
    if not normalized:
        return 0
    bounds = [
        -1,
        *np.flatnonzero(np.frombuffer(normalized, np.uint8) == ord(" ")).tolist(),
        len(normalized),
    ]
    ends = bounds[shingle_words:] or bounds[-1:]
    hashes = [
        xxh64_intdigest(normalized[bound + 1 : end], _SEED)
        for bound, end in zip(bounds, ends)
    ]
    return compute_fingerprint(np.array(hashes, np.uint64))


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = DEFAULT_SHINGLE_WORDS,
    radius: int = DEFAULT_RADIUS,
    bucket_size: int = DEFAULT_BUCKET_SIZE,
) -> DataFrame:
    """Return each row's ``key``, ``doc_id``, signed 64-bit ``fingerprint`` and the key of its group's ``leader``.

    Groups are the connected components formed by linking fingerprints within Hamming distance ``radius``. Null,
    empty and blank texts have fingerprint 0 and are linked like any other. The leader is the group's canonical
    document: the one with the smallest id, with nulls last and ties broken by text digest.
    Exact duplicates count once in the edge search, so its cost depends only on a group's distinct texts.
    """

    def hash_batch(texts: list[bytes]) -> list[np.ndarray]:
        return [
            np.array(
                [fingerprint(text, shingle_words) for text in texts], np.uint64
            ).view(np.int64)
        ]

    hashed = materialize(
        map_texts(
            docs.select(document_key(docs), "text"), hash_batch, "fingerprint bigint"
        ),
        "fingerprints",
    )
    hashed = hashed.withColumn("doc_id", F.col("key.doc_id"))
    components = connected_components(
        find_spanning_edges(hashed, radius, bucket_size)
    ).toDF("fingerprint", "component")
    joined = label_join(
        hashed, {"fingerprint": components}, spread_by="doc_id", how="left"
    )
    grouped = materialize(
        joined.withColumn("component", F.coalesce("component", "fingerprint")), "groups"
    )

    leader_key = F.min(F.struct(F.col("doc_id").isNull(), "key"))["key"]
    leaders = (
        grouped.groupBy("component")
        .agg(leader_key.alias("leader"), F.count("*").alias("size"))
        .filter("size > 1")
    )
    with_leaders = label_join(
        grouped,
        {"component": materialize(leaders, "leaders")},
        spread_by="doc_id",
        how="left",
    )
    return with_leaders.select(
        "key", "doc_id", "fingerprint", F.coalesce("leader", "key").alias("leader")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = DEFAULT_SHINGLE_WORDS,
    radius: int = DEFAULT_RADIUS,
) -> DataFrame:
    """Deduplicate ``docs``, keeping exactly one row for each group's leader with all its columns."""
    groups = group_near_duplicates(docs, shingle_words, radius)
    key_counts = groups.groupBy("key", F.expr("key = leader as leads")).count()
    duplicate_keys = materialize(key_counts.filter("not leads or count > 1"), "copies")
    unique_docs = without(docs, duplicate_keys)
    repeated_leaders = duplicate_keys.filter("leads")
    return (
        unique_docs
        if repeated_leaders.isEmpty()
        else unique_docs.union(one_row_each(docs, repeated_leaders))
    )
