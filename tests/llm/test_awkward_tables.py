"""Test queries with inputs beyond document text on empty tables, nulls, duplicates and conflicting column names."""

from functools import partial
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from martwright.llm import queries
from tests.comparison import assert_same_rows
from tests.llm.texts import make_random_text

# Each non-empty table contains every combination of these values twice.
EDGE_CASE_VALUES = {
    "documents": {
        "doc_id": [None, 1, 4],
        "text": [None, "", "one", make_random_text(9_000, 1)],
        "lang": [None, "en", "de"],
    },
    "labels": {"doc_id": [None, 1, 4, 99], "toxic": [None, 0, 1]},
    "benchmark": {"item_id": [None, 7], "text": [None, "", "one"]},
    "pages": {
        "page_id": [None, 1],
        "url": [None, "", "://", "https://example.org/" + "long/" * 2_000],
    },
}
CONFLICTING_COLUMNS = "HELD_OUT score result found Family share draw sketch size shard slot host rule hit_spans a.b".split()


@pytest.fixture(scope="module", params=[0, 2], ids=["empty", "awkward"])
def folder(request, tmp_path_factory) -> Path:
    folder = tmp_path_factory.mktemp("tables")
    for name, values in EDGE_CASE_VALUES.items():
        rows = [
            dict(zip(values, row)) | dict.fromkeys(CONFLICTING_COLUMNS, "mine")
            for row in product(*values.values())
        ]
        table = pa.Table.from_pylist(
            rows * request.param, pa.Table.from_pylist(rows).schema
        )
        pq.write_table(table, folder / f"{name}.parquet")
    return folder


@pytest.mark.parametrize(
    ("query", "table", "promise"),
    [
        (
            queries.toxicity_scores,
            "documents",
            "score BETWEEN 0 AND 1 AND predicted IN (0, 1)",
        ),
        (
            queries.language_predictions,
            "documents",
            "score BETWEEN 0 AND 1 AND lang_pred IN ('en', 'de', 'und')",
        ),
        (
            queries.benchmark_contamination,
            "documents",
            "contaminated = (n_words = 1) AND n_items = n_hit",
        ),
        (
            queries.shard_manifest,
            "documents",
            "shard BETWEEN 0 AND 7 AND size > 0 AND slot >= 0",
        ),
        (
            queries.url_verdicts,
            "pages",
            "host IN ('', 'example.org') AND rule IS NULL AND verdict IS NOT NULL",
        ),
    ],
    ids=["toxicity", "language", "contamination", "shards", "urls"],
)
def test_returns_valid_result_for_every_row(
    spark, frame, folder, query, table, promise
):
    if query is queries.url_verdicts:
        examples = [
            ("https://spam.example.org", True),
            ("", False),
            (None, True),
            ("x", None),
        ]
        query = partial(
            query, examples=frame(examples, "url string, blocked boolean").coalesce(1)
        )
    key = next(iter(EDGE_CASE_VALUES[table]))
    expected = [
        (value, True)
        for value in pq.read_table(folder / f"{table}.parquet")[key].to_pylist()
    ]
    assert_same_rows(
        query(spark, str(folder)).selectExpr(key, promise).collect(), expected
    )
