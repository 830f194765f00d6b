"""Queries that run each corpus operator with default settings on a full table in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.decontamination import find_leaks
from tillhouse.llm.documents import document_key
from tillhouse.llm.extraction import extract_main_text
from tillhouse.llm.labels import is_held_out
from tillhouse.llm.line_dedup import delete_repeated_lines
from tillhouse.llm.near_duplicates import group_near_duplicates
from tillhouse.llm.neighbour_graph import build_graph
from tillhouse.llm.packing import packing_manifest
from tillhouse.llm.quality import extract_features, score_quality, train_quality
from tillhouse.llm.recall import search_to_recall
from tillhouse.llm.tables import repartition_if_small, read
from tillhouse.llm.toxicity import score_toxicity, train_toxicity


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate runs of lines across all documents, keeping the first occurrence."""
    return delete_repeated_lines(
        read(spark, data_dir, "documents").select("doc_id", "text")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, excluding the 20% holdout labels from training."""
    docs = read(spark, data_dir, "documents")
    model = train_toxicity(docs, read(spark, data_dir, "labels").filter(~is_held_out()))
    return _select_predictions(
        score_toxicity(repartition_if_small(docs), model), "toxic_windows", "windows"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for quality, excluding the 20% holdout labels from training."""
    features_df = extract_features(
        repartition_if_small(read(spark, data_dir, "documents"))
    )
    model = train_quality(
        features_df, read(spark, data_dir, "labels").filter(~is_held_out())
    )
    scored_df = score_quality(features_df, model).withColumn(
        "doc_id", F.col("key.doc_id")
    )
    return _select_predictions(scored_df, "text_score", "metadata_score")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, number of matched benchmark items, and best match."""
    docs = read(spark, data_dir, "documents")
    leaks = find_leaks(repartition_if_small(docs), read(spark, data_dir, "benchmark"))
    best_match = F.min(
        F.struct(-F.col("similarity"), "first_word", "item_id", "similarity")
    )
    leaks_by_doc = leaks.groupBy("key").agg(
        F.count("*").alias("items"), best_match.alias("closest")
    )
    return (
        docs.select("doc_id", document_key(docs))
        .join(leaks_by_doc, "key", "left")
        .select(
            "doc_id",
            F.col("items").isNotNull().alias("contaminated"),
            F.zeroifnull("items").alias("items"),
            F.zeroifnull("closest.similarity").alias("similarity"),
            "closest.item_id",
            "closest.first_word",
        )
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the manifest that maps document chunks to positions in 1,024-token sequences."""
    return packing_manifest(repartition_if_small(read(spark, data_dir, "documents")))


def nearest_neighbours(
    spark: SparkSession, data_dir: str, query_every: int = 20
) -> DataFrame:
    """Index all embeddings and find the 20 nearest neighbours of each whose id is a multiple of ``query_every``."""
    embeddings = read(spark, data_dir, "embeddings")
    queries = embeddings.filter(F.col("vec_id") % query_every == 0).withColumnRenamed(
        "vec_id", "query_id"
    )
    return search_to_recall(build_graph(embeddings), queries)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate group."""
    return group_near_duplicates(
        repartition_if_small(read(spark, data_dir, "documents"))
    ).select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("leader.doc_id").alias("component_id"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read(spark, data_dir, "pages")).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def _select_predictions(scored_df: DataFrame, *extra_columns: str) -> DataFrame:
    predicted = (F.col("score") >= 0.5).cast("int")
    return scored_df.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
        *extra_columns
    )
