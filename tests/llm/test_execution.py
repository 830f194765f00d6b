"""Test that corpus operators are deterministic under task retries and avoid Python workers where they claim to."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from tests.llm.support import documents, sorted_rows, random_text
from tests.support.faults import inject_transient_failure
from tillhouse.llm.line_dedup import delete_repeated_lines
from tillhouse.llm.near_duplicates import group_near_duplicates
from tillhouse.llm.packing import packing_manifest
from tillhouse.llm.preferences import format_preferences
from tillhouse.plans.explain import get_physical_plan
from tillhouse.sources.tables import create_dataframe


@pytest.fixture
def docs(spark):
    """Sixty documents, a third of which have identical text."""
    return documents(spark, [(i, random_text(30, i % 3 and i)) for i in range(60)])


@pytest.mark.parametrize(
    "operator", [delete_repeated_lines, group_near_duplicates, packing_manifest]
)
def test_output_is_unchanged_by_task_retries_and_repartitioning(docs, operator):
    expected = sorted_rows(operator(docs).collect())
    assert (
        sorted_rows(operator(inject_transient_failure(docs.repartition(3))).collect())
        == expected
    )


def test_line_dedup_and_preference_formatting_need_no_python_worker(
    spark, docs, monkeypatch
):
    plans, original_write = [], DataFrameWriter.parquet

    def spy_write(writer, path):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    # Synthetic chat turn.
    turn = (1, "chosen", 0, "user", "hi")
    turns_df = create_dataframe(
        spark, [turn], "pair_id int, side string, turn int, role string, text string"
    )
    plans += [
        get_physical_plan(delete_repeated_lines(docs)),
        get_physical_plan(format_preferences(turns_df)),
    ]
    assert len(plans) > 5
    assert not re.search("Python|Pandas|Arrow|ExistingRDD", "".join(plans))
