"""Detect and remove documents that contain an item from an evaluation benchmark.

The search never shuffles the documents. Instead, the benchmark is broadcast in blocks of bounded size,
with one scan of the documents per block.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import to_list_array, broadcast_with_code, map_texts
from tillhouse.llm.documents import document_key, without
from tillhouse.llm.leak_search import Item, LeakRule, LeakSearch
from tillhouse.llm.words import Words
from tillhouse.operators.grouping import union_all
from tillhouse.operators.running import with_running_totals
from tillhouse.workspace import materialize

DEFAULT_BLOCK_SHINGLES = 2_000_000

# An item's entries in the Hamming index take as much memory as this many shingles.
_SHINGLES_PER_LISTING = 128
_LEAKS_SCHEMA = "leaks array<struct<item_id: bigint, similarity: double, first_word: bigint, words: bigint>>"


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    block_shingles: int = DEFAULT_BLOCK_SHINGLES,
) -> DataFrame:
    """Return one row per document and matching benchmark item.

    The output columns are ``key``, ``doc_id``, ``item_id``, ``similarity``, ``first_word`` and ``words``.

    Matching ignores case, punctuation and whitespace. The most similar match is reported, or the first on a tie.
    Texts and items that are null or have no words never match. An item shorter than a shingle would cause false
    positives, so it only matches a document of exactly those words. Duplicate rows in either table count once.
    """
    leak_dfs = []
    for items in _iter_item_blocks(
        _weighted_items(benchmark, rule.shingle_words), block_shingles
    ):
        search_bc = broadcast_with_code(docs.sparkSession, LeakSearch(items, rule))
        matches_df = map_texts(
            docs.select(document_key(docs), "text"),
            lambda texts: [search_bc.value.find(texts)],
            _LEAKS_SCHEMA,
        )
        leak_dfs.append(
            materialize(
                matches_df.select("key", "key.doc_id", F.inline("leaks")), "leaks"
            )
        )
        search_bc.unpersist()
    return union_all(leak_dfs).distinct()


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item, preserving all columns."""
    return without(docs, find_leaks(docs, benchmark, rule))


def _weighted_items(benchmark: DataFrame, shingle_words: int) -> DataFrame:
    """Return each item's shingles and weights, down-weighting text shared by many items, such as instructions."""

    def compute_shingles(texts: list[bytes]) -> list[pa.Array]:
        shingles, offsets = Words.of(texts).shingles(shingle_words)
        return [to_list_array(shingles.view(np.int64), offsets)]

    items_df = map_texts(
        benchmark.select("item_id", "text").distinct(),
        compute_shingles,
        "shingles array<bigint>",
    )
    exploded_shingles = F.posexplode("shingles").alias("place", "shingle")
    shingles_df = materialize(
        items_df.select(
            "item_id", F.xxhash64("shingles").alias("wording"), exploded_shingles
        ),
        "shingles",
    )
    weights_df = shingles_df.groupBy("shingle").agg(
        (1 / (1 + F.log(F.count_distinct("wording")))).alias("weight")
    )
    return (
        shingles_df.join(materialize(weights_df, "weights"), "shingle")
        .groupBy("item_id", "wording")
        .agg(
            F.sort_array(F.collect_set(F.struct("place", "shingle", "weight"))).alias(
                "parts"
            )
        )
        .select(
            "item_id",
            "wording",
            F.col("parts.shingle").alias("shingles"),
            F.col("parts.weight").alias("weights"),
        )
    )


def _iter_item_blocks(items_df: DataFrame, block_shingles: int) -> Iterator[list[Item]]:
    """Collect items in blocks that exceed ``block_shingles`` by at most one item. Empty input yields one empty block."""
    item_size = F.size("shingles") + _SHINGLES_PER_LISTING
    totals_df = with_running_totals(
        items_df, ["wording", "item_id"], {"size": item_size}
    )
    block_index = F.floor((F.col("running_size") - item_size) / block_shingles)
    blocks_df = materialize(totals_df.withColumn("block", block_index), "items")
    for block in sorted(
        row.block for row in blocks_df.select("block").distinct().collect()
    ) or [0]:
        block_table = blocks_df.filter(F.col("block") == block).toArrow()
        yield [
            Item(
                item_id.as_py(),
                shingles.values.to_numpy().view(np.uint64),
                weights.values.to_numpy(),
            )
            for item_id, shingles, weights in zip(
                block_table["item_id"], block_table["shingles"], block_table["weights"]
            )
        ]
