"""Turn raw documents into training tokens: filter, deduplicate, decontaminate and tokenize.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's full output and ``sf_dir``
is the input table directory. Every stage except the last preserves its input columns, regardless of name.
Null text is treated as empty, identical rows are kept or dropped together, and empty input gives empty output.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.llm import bpe
from martwright.llm.decontamination import mark_contamination
from martwright.llm.fertility import apply_quality_rules, measure_quality
from martwright.llm.frames import checkpoint_step
from martwright.llm.jaccard_join import drop_near_duplicates
from martwright.llm.queries import read_table
from martwright.llm.substring_dedup import deduplicate_substrings


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive or outside the token fertility bounds for their script."""
    return _apply_preserving_columns(
        docs, lambda df: apply_quality_rules(measure_quality(df)).filter("kept")
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ``doc_id`` per near-duplicate cluster (Jaccard threshold of 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages seen in earlier documents, update ``n_chars`` and drop documents that lose every word."""

    def remove_duplicate_passages(df: DataFrame) -> DataFrame:
        is_unchanged = F.col("n_removed") == 0
        updates = {"text": F.col("kept_text")}
        if dtype := dict(df.dtypes).get("n_chars"):
            updates["n_chars"] = F.when(is_unchanged, F.col("n_chars")).otherwise(
                F.length("kept_text").cast(dtype)
            )
        return (
            deduplicate_substrings(df)
            .filter(is_unchanged | (F.col("n_removed") < F.col("n_words")))
            .withColumns(updates)
        )

    return _apply_preserving_columns(docs, remove_duplicate_passages)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps the ``benchmark`` table."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    return _apply_preserving_columns(
        docs,
        lambda df: mark_contamination(df, benchmark).filter(~F.col("contaminated")),
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``token_ids``, ``n_tokens`` and ``round_trip`` (whether decoding restores the text)."""
    tokenizer = bpe.ByteBpe.from_file(bpe.vocabulary_path(bpe.BYTE_BPE_FILE))
    return bpe.round_trip(docs.select("doc_id", "text"), tokenizer).select(
        "doc_id",
        "token_ids",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("round_trip"),
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, checkpointing each result to the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = checkpoint_step(stage(spark, docs, sf_dir), name)
    return docs


def _apply_preserving_columns(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform``, temporarily renaming pass-through columns to avoid collisions with its output."""
    aliases = [
        name if name in ("doc_id", "text", "n_chars") else f"_{i}"
        for i, name in enumerate(docs.columns)
    ]
    return transform(docs.toDF(*aliases)).select(*aliases).toDF(*docs.columns)
