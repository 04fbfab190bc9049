"""Tests for streaming deduplication, using grouping by full text as the reference."""

from collections import defaultdict

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from gavel.llm.exact_dedup import ExactDedup, drop_exact_duplicates, sha256
from gavel.llm.queries import exact_copies
from gavel.llm.sql import EXACT_DUPLICATES
from gavel.sources.commits import VersionedTable
from tests.compare import assert_matches_sql, written_plans
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_prose,
    sort_rows,
    write_tables,
)


def reference_dedup(rows: list[tuple]) -> list[tuple]:
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[(text or "").encode().lower()].append(doc_id)
    return [
        (id_, max(ids), len(ids), id_ == max(ids))
        for ids in ids_by_text.values()
        for id_ in ids
    ]


def test_report_matches_sql_and_uses_no_python_udfs(spark, tmp_path):
    long_text = generate_prose(0, 200_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "ÉA",
        "Éa",
        "éa",
        long_text,
        long_text.upper(),
        long_text + ".",
        *["hot", "HOT"] * 300,
    ]
    data_dir = write_tables(
        tmp_path / "a folder",
        documents=create_documents_df(spark, enumerate(texts, -5)),
    )
    with written_plans() as plans:
        assert_matches_sql(exact_copies(spark, data_dir), EXACT_DUPLICATES, data_dir)
    assert not any(
        operator in plan
        for plan in plans
        for operator in ("Python", "Pandas", "InArrow")
    )


def length_only(text):
    """Use the text length as the digest to force hash collisions."""
    return F.length(text).cast("string").cast("binary")


@pytest.mark.parametrize("digest", [sha256, length_only])
def test_recovers_state_on_restart_and_handles_hash_collisions(
    spark, tmp_path, monkeypatch, digest
):
    input_batches = [
        [(5, "abc"), (6, "xyz"), (7, "lone text")],
        [(1, "ABC"), (9, "Xyz"), (2, "xyz"), (3, None), (4, "")],
    ]
    source_path = str(tmp_path / "documents.parquet")
    work_dir = tmp_path / "work"
    schema = create_documents_df(spark, []).schema
    original_write_batch = VersionedTable.write_batch

    def create_job() -> ExactDedup:
        return ExactDedup(spark, source_path, schema, str(work_dir), digest=digest)

    def write_then_fail(*args):
        original_write_batch(*args)
        raise InterruptedError("stopped by the test")

    write_tables(tmp_path, documents=create_documents_df(spark, input_batches[0]))
    with monkeypatch.context() as patcher, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patcher.setattr(VersionedTable, "write_batch", write_then_fail)
        create_job().catch_up()
    write_tables(tmp_path, documents=create_documents_df(spark, input_batches[1]))
    monkeypatch.setattr("gavel.operators.joins._MAX_BROADCAST_BYTES", -1)
    decisions_df = (
        create_job()
        .catch_up()
        .decisions()
        .select("doc_id", "keep_id", "group_size", "kept")
    )
    assert sort_rows(decisions_df) == sort_rows(
        reference_dedup(input_batches[0] + input_batches[1])
    )
    assert list(work_dir.glob("checkpoint/state/**/*.changelog"))
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


@pytest.mark.parametrize("batch_bytes, batches", [(None, 1), (1, 2)])
def test_processes_backlog_in_one_batch_unless_size_limited(
    spark, tmp_path, batch_bytes, batches
):
    rows = [(1, "a"), (2, "A")]
    source_path = str(tmp_path / "documents")
    for row in rows:
        create_documents_df(spark, [row]).coalesce(1).write.mode("append").parquet(
            source_path
        )
    schema = create_documents_df(spark, []).schema
    job = ExactDedup(
        spark, source_path, schema, str(tmp_path), batch_bytes=batch_bytes
    ).catch_up()
    decisions_df = job.decisions().select("doc_id", "keep_id", "group_size", "kept")
    assert sort_rows(decisions_df) == sort_rows(reference_dedup(rows))
    assert len(list(tmp_path.glob("checkpoint/commits/[0-9]*"))) == batches


def test_removes_duplicates_and_preserves_all_columns(spark):
    rows = [
        (1, "a"),
        (1, "a"),
        (None, "A"),
        (None, "b"),
        (None, "b"),
        (2, None),
        (3, ""),
    ]
    deduped_df = drop_exact_duplicates(create_documents_df(spark, rows))
    assert sort_rows(deduped_df) == sort_rows(
        create_documents_df(spark, [(1, "a"), (None, "b"), (3, "")])
    )


def test_respects_filters_on_file_backed_input(spark, tmp_path):
    write_tables(tmp_path, documents=create_documents_df(spark, [(1, "a"), (2, "a")]))
    docs_df = spark.read.parquet(str(tmp_path / "documents.parquet"))
    assert [
        row.doc_id
        for row in drop_exact_duplicates(docs_df.where("doc_id < 2")).collect()
    ] == [1]
    assert drop_exact_duplicates(docs_df.where("doc_id > 2")).collect() == []
