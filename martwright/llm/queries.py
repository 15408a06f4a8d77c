"""Queries that run each operator over a full table and return one summary row per record.

``folder`` contains ``documents.parquet`` and, where needed, ``labels.parquet``,
``benchmark.parquet`` and ``pages.parquet``. Large outputs such as texts and token lists are reported as
SHA-256 digests, so that two runs are cheap to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.llm import bpe, sharding
from martwright.llm.decontamination import mark_contamination
from martwright.llm.fertility import apply_quality_rules, measure_quality
from martwright.llm.jaccard_join import (
    component_labels,
    with_components,
    with_shingle_counts,
)
from martwright.llm.language_id import LanguageModel
from martwright.llm.licenses import scan_licenses
from martwright.llm.shingle_sets import Similarity
from martwright.llm.substring_dedup import deduplicate_substrings
from martwright.llm.toxicity import TOXICITY_THRESHOLD, ToxicityModel
from martwright.llm.url_filter import ALLOW, BLOCK, UrlModel, classify_urls
from martwright.workspace import new_scratch_path

URL_RULES = {
    "net/": BLOCK,
    "example.net/en/": ALLOW,
    "example.com/de/": BLOCK,
    "org/fr/": ALLOW,
}
SHARDS = 8
NEAR_DUPLICATE_SIMILARITY = Similarity(shingle_words=4, percent=85)


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{str(folder).rstrip('/')}/{table_name}.parquet")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words substring deduplication removes from each document and a digest of the rest."""
    kept_text = F.coalesce("kept_text", F.lit(""))
    normalized_text = F.trim(
        F.regexp_replace(kept_text, r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return deduplicate_substrings(_read_texts(spark, folder)).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity, holding out the labels of one of four folds from training."""
    docs = _read_texts(spark, folder)
    is_held_out = _fold_id(4) == 2
    model = ToxicityModel.fit(
        docs, read_table(spark, folder, "labels").filter(~is_held_out)
    )
    score = F.col("toxicity")
    return model.score(docs).select(
        "doc_id",
        is_held_out.alias("held_out"),
        score.alias("score"),
        (score >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def token_round_trip(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning its token count and digests of both outputs."""
    tokenizer = bpe.ByteBpe.from_file(
        bpe.vocabulary_path(bpe.BYTE_BPE_FILE, tokenizer_dir)
    )
    return bpe.round_trip(_read_texts(spark, folder), tokenizer).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        _list_digest(F.col("token_ids").cast("array<string>")).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's overlap with the benchmark and the number of benchmark items it matches."""
    return mark_contamination(
        _read_texts(spark, folder), read_table(spark, folder, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        _list_digest(F.col("item_ids")).alias("items_sha256"),
        "contaminated",
    )


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's distinct shingle count and connected component under ``NEAR_DUPLICATE_SIMILARITY``."""
    docs = _read_texts(spark, folder)
    return with_components(
        with_shingle_counts(docs, NEAR_DUPLICATE_SIMILARITY).drop("text"),
        component_labels(docs, NEAR_DUPLICATE_SIMILARITY),
    )


def url_verdicts(spark: SparkSession, folder: str, examples: DataFrame) -> DataFrame:
    """Allow or block every page using ``URL_RULES``, falling back to a model fitted on the labelled ``examples``."""
    classified = classify_urls(
        read_table(spark, folder, "pages"), UrlModel.fit(examples), URL_RULES
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_score"
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's counts, tokenizer metrics and whether it passes its script's quality thresholds."""
    return apply_quality_rules(measure_quality(_read_texts(spark, folder))).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
            "kept",
        ),
        *("script", "chars_per_token", "fallback_share", "token_entropy"),
        F.array_join("rejections", ",").alias("rejections"),
    )


def shard_manifest(
    spark: SparkSession, folder: str, map_folder: str | None = None
) -> DataFrame:
    """Assign documents to shards balanced by byte size; ``slot`` is a document's position within its shard."""
    docs = _read_texts(spark, folder)
    slot_map = sharding.rebalance(
        docs, map_folder or new_scratch_path(spark, "slot-map"), SHARDS
    )
    return sharding.manifest(docs, slot_map).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        F.lit(slot_map.version).alias("map_version"),
    )


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language, holding out one of five folds from training."""
    docs = read_table(spark, folder, "documents")
    is_held_out = _fold_id(5) == 0
    model = LanguageModel.fit(docs.filter(~is_held_out))
    return model.predict(docs).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "lang_pred",
        F.col("lang_score").alias("score"),
        "family",
    )


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise the license mentions and license template matches in each document."""
    mention_labels = F.col("mentions.label")
    template_labels = F.col("licenses.label")
    return scan_licenses(_read_texts(spark, folder)).select(
        "doc_id",
        "n_words",
        F.size("mentions").cast("bigint").alias("n_base"),
        F.array_min("mentions.first_word").alias("first_word"),
        F.array_max("mentions.first_word").alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct(mention_labels)), ",").alias(
            "base_labels"
        ),
        F.array_join(
            F.sort_array(F.array_union(mention_labels, template_labels)), ","
        ).alias("labels"),
        F.col("license_score").alias("score"),
    )


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text")


def _fold_id(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds


def _list_digest(strings: Column) -> Column:
    return F.sha2(F.array_join(strings, ","), 256)
