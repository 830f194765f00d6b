"""Filter a document table by key while preserving its other columns.

A document is identified by its ``doc_id`` and its text. Rows that match on both are treated as the same
document; rows that share only the id, or have a null id, are evaluated independently.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.grouping import top_per_group
from tillhouse.operators.joins import broadcast_keys_if_small


def document_key(docs: DataFrame) -> Column:
    """Build the composite join ``key`` for ``docs``. Wrapping the id in a struct makes the join null-safe."""
    return F.struct(
        docs["doc_id"].alias("doc_id"), F.xxhash64(docs["text"]).alias("digest")
    ).alias("key")


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with the materialized table ``rejected`` on ``key``, leaving the remaining rows unchanged.

    The texts are shuffled only if there are too many rejected keys to broadcast.
    """
    keys_df = broadcast_keys_if_small(rejected.select("key"))
    return docs.join(keys_df, document_key(docs) == keys_df["key"], "left_anti")


def one_row_each(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """Filter ``docs`` to the keys in the materialized table ``chosen`` and deduplicate to one unchanged row per key."""
    keys_df = broadcast_keys_if_small(chosen.select("key"))
    key_col = unique_column_name(docs, "key")
    rank_col = unique_column_name(docs, "place")
    matched_df = docs.join(
        keys_df, document_key(docs) == keys_df["key"], "left_semi"
    ).withColumn(key_col, document_key(docs))
    return top_per_group(matched_df, [key_col], [key_col], 1, rank_col).drop(
        key_col, rank_col
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
