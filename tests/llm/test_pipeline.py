"""Tests that each corpus pipeline stage removes the content it targets and leaves the rest unchanged."""

import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corpus_pipeline import STAGES, run
from martwright.llm.bpe import BYTE_BPE_FILE, vocabulary_path
from tests.comparison import assert_same_rows
from tests.llm.texts import PLAIN_WORDS


def make_quality_text(num_words: int, seed: int) -> str:
    """Generate random text from real words so that it passes the quality rules."""
    vocabulary = [
        *PLAIN_WORDS,
        *"a an and as at by for in is it of on or the to was".split(),
    ]
    return " ".join(random.Random(seed).choices(vocabulary, k=num_words))


PASSAGE = make_quality_text(60, seed=1)
QUESTION = make_quality_text(30, seed=2)


@pytest.fixture
def folder(frame, tmp_path) -> str:
    frame([(1, QUESTION)], "item_id bigint, text string").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    return str(tmp_path)


def test_pipeline_applies_every_stage(spark, documents, folder):
    original = f"{make_quality_text(200, seed=3)}\n{PASSAGE}"
    unique_prefix = make_quality_text(150, seed=4) + "."
    expected = {0: original, 3: f"{unique_prefix}\n", 7: make_quality_text(100, seed=5)}
    texts = [
        original,
        original,
        f"Copied: {original}",
        f"{unique_prefix}\n{PASSAGE}",
        "spam " * 50,
        None,
    ]
    documents(
        [*texts, f"{make_quality_text(90, seed=6)} {QUESTION}", expected[7]]
    ).write.parquet(f"{folder}/documents.parquet")
    tokenizer = Tokenizer.from_file(str(vocabulary_path(BYTE_BPE_FILE)))
    rows = run(spark, folder).collect()
    assert {row.doc_id: tokenizer.decode(row.token_ids) for row in rows} == expected
    assert all(row.round_trip and row.n_tokens == len(row.token_ids) for row in rows)


@pytest.mark.parametrize(("name", "stage"), STAGES)
def test_stage_handles_edge_cases_column_collisions_and_empty_input(
    spark, documents, folder, name, stage
):
    valid_rows = [
        (1, make_quality_text(80, seed=7)),
        (1, make_quality_text(80, seed=7)),
        (None, make_quality_text(80, seed=8)),
        (2, make_quality_text(30_000, seed=9)),
    ]
    colliding_columns = (
        "kept",
        "n_words",
        "n_removed",
        "component_id",
        "contaminated",
        "token_ids",
        "a.b",
    )
    docs = documents([*valid_rows, (3, None), (4, "")]).withColumns(
        {column: F.lit("mine") for column in colliding_columns}
    )
    docs = docs.withColumn("n_chars", F.lit(None).cast("bigint"))
    result = stage(spark, docs, folder)
    expected = docs.filter("text > ''") if name == "quality_rules" else docs
    if name == "bpe_encoding":
        result = result.filter("round_trip").select("doc_id")
        expected = docs.select("doc_id")
    assert result.dtypes == expected.dtypes
    assert_same_rows(result.collect(), expected.collect())
    assert stage(spark, docs.limit(0), folder).collect() == []
