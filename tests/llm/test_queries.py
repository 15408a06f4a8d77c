"""Tests for full-table queries, using reference SQL where available and held-out rows for trained models."""

from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from martwright.llm import definitions, queries
from tests.comparison import assert_same_rows
from tests.llm.texts import EDGE_CASE_TEXTS, make_labelled_urls

REFERENCE_SQL = {
    queries.repeated_passages: definitions.REPEATED_PASSAGES_SQL,
    queries.benchmark_contamination: definitions.BENCHMARK_CONTAMINATION_SQL,
    queries.near_duplicate_components: definitions.NEAR_DUPLICATE_COMPONENTS_SQL,
    queries.quality_verdicts: definitions.QUALITY_COUNTS_SQL,
    queries.license_labels: definitions.LICENSE_MENTIONS_SQL,
}


@pytest.fixture(scope="module")
def folder(data_dir, tmp_path_factory) -> Path:
    """Return a directory containing the smallest sample dataset plus edge-case texts."""
    folder = tmp_path_factory.mktemp("corpus")
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "a\n \na\n \na \na\r\na"]
    edge_cases = pa.table({"doc_id": range(-len(texts), 0), "text": texts})
    sample = pq.read_table(
        data_dir / "sf0.001" / "documents.parquet", columns=edge_cases.column_names
    )
    pq.write_table(
        pa.concat_tables([sample.cast(edge_cases.schema), edge_cases]),
        folder / "documents.parquet",
    )
    pq.write_table(
        pq.read_table(data_dir / "sf0.001" / "benchmark.parquet"),
        folder / "benchmark.parquet",
    )
    return folder


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, folder, query):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(str(folder / f"{table}.parquet")).create_view(table)
        expected = connection.sql(REFERENCE_SQL[query])
        assert_same_rows(
            query(spark, str(folder)).select(*expected.columns).collect(),
            expected.fetchall(),
        )


def test_toxicity_precision_and_recall_on_held_out_documents(spark, data_dir):
    folder = str(data_dir / "sf0.1")
    scored = queries.toxicity_scores(spark, folder).join(
        queries.read_table(spark, folder, "labels"), "doc_id"
    )
    held_out = scored.filter("held_out")
    true_positives, num_flagged, num_toxic = held_out.selectExpr(
        "sum(predicted * toxic)", "sum(predicted)", "sum(toxic)"
    ).first()
    assert true_positives > 0.9 * max(num_flagged, num_toxic)


def test_language_accuracy_on_held_out_documents(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    predictions = queries.language_predictions(spark, folder).filter("held_out")
    predictions = predictions.join(
        queries.read_table(spark, folder, "documents"), "doc_id"
    )
    assert (
        predictions.agg(
            F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))
        ).first()[0]
        > 0.98
    )


def test_tokenization_round_trips_every_text(spark, folder):
    expected = queries.read_table(spark, folder, "documents").selectExpr(
        "doc_id", "sha2(coalesce(text, ''), 256)"
    )
    decoded = queries.token_round_trip(spark, str(folder)).select(
        "doc_id", "decoded_sha256"
    )
    assert_same_rows(decoded.collect(), expected.collect())


def test_every_page_is_classified_and_every_document_gets_a_unique_slot(
    spark, data_dir, frame
):
    folder = str(data_dir / "sf0.01")
    examples = frame(make_labelled_urls(90, seed=1), "url string, blocked boolean")
    verdict_counts = dict(
        queries.url_verdicts(spark, folder, examples)
        .groupBy("verdict")
        .count()
        .collect()
    )
    assert (
        verdict_counts["allow"] + verdict_counts["block"]
        == queries.read_table(spark, folder, "pages").count()
    )
    shard_slots = (
        queries.shard_manifest(spark, folder).select("shard", "slot").distinct()
    )
    assert shard_slots.count() == queries.read_table(spark, folder, "documents").count()
