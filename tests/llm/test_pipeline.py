import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

import corpus_pipeline
from tests.llm.support import documents, reference_token_ids, random_text, table
from tillhouse.llm.documents import document_key, one_row_each, without
from tillhouse.llm.stages import deduplicate_documents, deduplicate_lines, run_stages
from tillhouse.operators import joins
from tillhouse.plans.explain import get_physical_plan


def write_corpus(spark, data_dir, texts, labels, benchmark_items):
    tables = {
        "documents": documents(spark, texts),
        "labels": table(spark, "labels", labels),
        "benchmark": table(spark, "benchmark", benchmark_items),
    }
    for name, df in tables.items():
        pq.write_table(df.toArrow(), data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory):
    """The input rows and each stage's output for a synthetic corpus with one case per stage, plus edge cases."""
    item = random_text(30, "item")
    passage = random_text(60, "passage")
    original = random_text(3000, "original")
    clean = [(i, random_text(40 + 9 * i, i)) for i in range(40)]
    junk = [(i, random_text(50, i).replace(" ", "$$$ ")) for i in range(40, 60)]
    stage_cases = [
        (60, f"{random_text(50, 60)}\n{passage}"),
        (61, f"{passage}\n{random_text(50, 61)}"),
        (62, clean[0][1]),
        (63, original),
        (64, f"{original} again"),
        (65, f"{random_text(50, 65)} {item}"),
    ]
    edge_cases = [clean[1], (70, None), (71, ""), (None, random_text(80, "no id"))]
    labels = [(i, int(i not in range(40, 60)), None) for i in [*range(55), 60, 63, 70]]
    data_dir = write_corpus(
        spark,
        tmp_path_factory.mktemp("corpus"),
        clean + junk + stage_cases + edge_cases,
        labels,
        [(1, item)],
    )
    stage_inputs = []

    def capture_input(stage):
        return lambda spark, docs, data_dir: stage_inputs.append(
            docs.collect()
        ) or stage(spark, docs, data_dir)

    packed_df = run_stages(
        spark,
        data_dir,
        [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    return [*stage_inputs, packed_df.collect()]


def test_each_stage_removes_only_expected_documents(outputs):
    ids = [{row.doc_id for row in rows} for rows in outputs]
    assert [before - after for before, after in zip(ids, ids[1:])] == [
        set(range(40, 60)),
        {62},
        {64, 71},
        {65},
        set(),
    ]
    assert len(outputs[3]) == len(ids[3])


def test_stages_before_packing_preserve_document_schema(outputs):
    for rows in outputs[:-1]:
        assert list(rows[0].asDict()) == ["doc_id", "text", "lang", "source", "n_chars"]
        assert all(row.n_chars == len(row.text) for row in rows if row.text is not None)


def test_packing_uses_cleaned_text_from_upstream_stages(outputs):
    assert {row.doc_id: row.text for row in outputs[-2]}[61] == random_text(50, 61)
    assert sum(row.length for row in outputs[-1]) == sum(
        len(reference_token_ids(row.text)) + 1 for row in outputs[-2]
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, [], [], [])
    ).isEmpty()


def test_near_dedup_does_not_broadcast_exploded_rows(spark, monkeypatch):
    plans = []
    original_write = DataFrameWriter.parquet

    def spy_write(writer, path):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    docs = documents(spark, [(i, random_text(30, i % 3)) for i in range(6)])
    assert sorted(
        row.doc_id for row in deduplicate_documents(spark, docs, "").collect()
    ) == [0, 1, 2]
    explode_plans = [plan for plan in plans if "posexplode" in plan]
    assert explode_plans and not any("Broadcast" in plan for plan in explode_plans)


@pytest.mark.parametrize("pick", [without, one_row_each])
@pytest.mark.parametrize(("keys", "is_broadcast"), [(1_000, True), (500_000, False)])
def test_only_small_document_key_lists_are_broadcast(spark, pick, keys, is_broadcast):
    docs = spark.range(keys).selectExpr("id as doc_id", "string(id) as text")
    lookup_df = spark.range(keys).selectExpr("id as doc_id", "string(id) as text")
    assert (
        "Broadcast"
        in get_physical_plan(pick(docs, lookup_df.select(document_key(lookup_df))))
    ) == is_broadcast


@pytest.mark.parametrize(
    ("stage", "kept"), [(deduplicate_lines, [0, 2, 3]), (deduplicate_documents, [0, 3])]
)
def test_duplicate_key_lists_over_broadcast_limit_are_shuffled(
    spark, monkeypatch, stage, kept
):
    plans = []
    original_write = DataFrameWriter.parquet

    def spy_write(writer, path):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    monkeypatch.setattr(joins, "KEY_LIST_LIMIT_BYTES", 1, raising=False)
    text = random_text(1000, "long")
    result_df = stage(
        spark,
        documents(
            spark,
            enumerate([text, text, f"{text} and some more", random_text(30, "other")]),
        ),
        "",
    )
    plans.append(get_physical_plan(result_df))
    assert sorted(row.doc_id for row in result_df.collect()) == kept
    broadcast_joins = re.findall("BroadcastHashJoin.*", "".join(plans))
    # Hot keys and block offsets are safe to broadcast: they scale with partition count, not document count.
    assert [
        join
        for join in broadcast_joins
        if "_hot_key" not in join and "_block" not in join
    ] == []
