"""Convert raw documents into packed training sequences: filter, deduplicate, decontaminate and pack."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm import stages

STAGES: list[tuple[str, stages.Stage]] = [
    ("quality_classifier", stages.filter_quality),
    ("line_dedup", stages.deduplicate_lines),
    ("simhash_near_dedup", stages.deduplicate_documents),
    ("benchmark_decontamination", stages.decontaminate),
    ("best_fit_packing", stages.pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents in ``data_dir`` and return the packed pieces."""
    return stages.run_stages(spark, data_dir, STAGES)
