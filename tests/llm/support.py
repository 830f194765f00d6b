"""Helpers for building small test corpora from synthetic words."""

import os
import random
from collections.abc import Iterable, Sequence
from functools import cache

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillhouse.llm.bpe import DEFAULT_VOCABULARY
from tillhouse.llm.tables import SCHEMAS
from tillhouse.sources.tables import create_dataframe

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "key Lines deleted runs place score label block node page shared part fingerprint start _block".split()


def random_words(count: int, seed: object) -> list[str]:
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices("abcdefghiklmnoprstué", k=rng.randint(2, 9)))
        for _ in range(count)
    ]


def random_text(word_count: int, seed: object) -> str:
    return " ".join(random_words(word_count, seed))


def table(spark: SparkSession, name: str, rows: Iterable[Sequence]) -> DataFrame:
    return create_dataframe(spark, rows, SCHEMAS[name])


def documents(
    spark: SparkSession, texts: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a documents DataFrame from (id, text) pairs, with extra columns to expose name collisions."""
    rows = [
        (doc_id, text, None, "web", None if text is None else len(text))
        for doc_id, text in texts
    ]
    return with_conflicting_columns(table(spark, "documents", rows))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: F.lit("extra")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def read_parquet_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(os.path.join(data_dir, f"{table_name}.parquet")).to_pylist()


def sorted_rows(rows: Iterable[Sequence]) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


@cache
def plain_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )


def reference_token_ids(text: str | None) -> list[int]:
    return plain_tokenizer().encode(text or "", add_special_tokens=False).ids
