from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tastemill.llm.scratch import ScratchSpace, materialize_result
from tests.llm.support import generate_text, table
from tests.llm.test_classifiers import generate_toxic_text
from tests.llm.test_near_duplicates import apply_random_edits
from tests.test_resilience import simulate_executor_data_loss

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
LABELS_SCHEMA = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})
PASSAGE = generate_text("passage", 51, 300)


def write_input_tables(data_dir, texts, labels):
    rows = [
        (doc_id, text, None, "ab"[len(text or "") % 2], len(text or ""))
        for doc_id, text in texts
    ]
    docs = [dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(docs, DOCUMENTS_SCHEMA), data_dir / "documents.parquet"
    )
    pq.write_table(
        pa.Table.from_pylist(labels, LABELS_SCHEMA), data_dir / "labels.parquet"
    )
    return str(data_dir)


@pytest.fixture
def losing_executors(spark, monkeypatch):
    """Simulate executor loss by dropping all shuffle files and caches before each intermediate table write."""
    original_write = ScratchSpace.table

    def write_after_data_loss(scratch, df):
        simulate_executor_data_loss(spark)
        return original_write(scratch, df)

    monkeypatch.setattr(ScratchSpace, "table", write_after_data_loss)


def test_each_stage_changes_only_targeted_documents(spark, tmp_path, losing_executors):
    clean = {n: generate_text(n, 120, 300) for n in range(200)}
    toxic = {n: generate_toxic_text(n) for n in range(200, 240)}
    duplicates = {300: clean[0], 301: apply_random_edits(clean[1], 2, 0)}
    with_passage = {
        n: f"{generate_text(n, 100, 300)}|{n}{PASSAGE}{n % 10}" for n in (400, 401, 402)
    } | {403: PASSAGE}
    texts = [
        *(clean | toxic | duplicates | with_passage).items(),
        (2, clean[2]),
        (None, "no id"),
        (500, None),
        (501, ""),
    ]
    labels = [{"doc_id": n, "toxic": int(n in toxic)} for n in range(20, 230)]
    data_dir = write_input_tables(tmp_path, texts, labels)
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.toArrow().schema == DOCUMENTS_SCHEMA
        docs_df = materialize_result(stage(spark, docs_df, data_dir))
        stage_outputs.append(docs_df.collect())

    non_toxic, deduplicated, trimmed, mixed, chunks = stage_outputs
    assert Counter(row[:2] for row in non_toxic) == Counter(
        row for row in texts if row[0] not in toxic
    )
    assert Counter(row.doc_id for row in deduplicated) == Counter(
        [*clean, *with_passage, None, 500]
    )
    expected = {
        n: text if n == 400 else text.replace(PASSAGE, "")
        for n, text in with_passage.items()
        if n != 403
    }
    assert dict(row[:2] for row in trimmed) == clean | expected | {None: "no id"}
    assert all(row.n_chars == len(row.text) for row in trimmed) and set(mixed) <= set(
        trimmed
    )
    word_counts = Counter(row.source for row in mixed for _ in row.text.split())
    assert word_counts["b"] / word_counts["a"] == pytest.approx(2, rel=0.02)
    assert Counter(row.doc_id for row in chunks if row.start == 0) == Counter(
        row.doc_id for row in mixed
    )


def test_passage_removal_and_empty_text_filter_use_one_python_worker_per_task(
    spark, tmp_path, capsys
):
    docs_df = table(
        spark, [(1, PASSAGE), (2, PASSAGE), (3, f"{PASSAGE}!")], DOCUMENTS_SCHEMA
    )
    trimmed_df = corpus_pipeline.without_repeated_passages(
        spark, docs_df, str(tmp_path)
    )
    trimmed_df.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
    assert sorted(row[:2] for row in trimmed_df.collect()) == [(1, PASSAGE), (3, "!")]


def test_empty_input(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_input_tables(tmp_path, [], [])).collect() == []
    )
