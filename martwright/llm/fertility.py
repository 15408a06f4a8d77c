"""Text quality rules based on statistics from public tokenizers.

Prose in a language the vocabulary covers produces long, varied tokens. Markup, symbol noise, mojibake
and degenerate generated text produce short tokens, byte fallbacks or a few heavily repeated tokens.
Three metrics detect this, each with thresholds per script or language:

``chars_per_token``
    Letters and digits per token, using whichever of the two tokenizers produces fewer tokens.
    Symbols increase the token count but not the character count.
``fallback_share``
    The fraction of SentencePiece tokens that are byte fallbacks or unknown.
``token_entropy``
    Collision entropy of the SentencePiece tokens in bits: the negative log probability that two tokens
    in the text are equal. Unlike empirical Shannon entropy, it does not grow with text length.

Words are tokenized independently, so whitespace has no effect and each distinct word is encoded once per batch.
"""

from collections.abc import Mapping
from dataclasses import asdict, dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.llm.arrays import (
    bytes_to_strings,
    run_start_mask,
    interval_mask,
    ngram_hashes,
    mix_hash64,
    lengths_to_offsets,
    lengths_to_parent_indices,
    run_starts_and_lengths,
    segment_sums,
)
from martwright.llm.bpe import BYTE_BPE_FILE, ByteBpe, vocabulary_path
from martwright.llm.frames import Columns, annotate
from martwright.llm.words import Words

PIECE_FILE = "piece_bpe_32k.model"
MIN_WORDS = 20
REPEAT_WINDOW_WORDS = 8
MAX_REPEAT_PERCENT = 30
SYMBOLS = "[#*$%&|<>]"

QUALITY_METRICS_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "script string, chars_per_token double, fallback_share double, token_entropy double"
)


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for the three tokenizer metrics. The defaults target Latin script."""

    min_chars_per_token: float = 1.45
    max_chars_per_token: float = 7.0
    max_fallback_share: float = 0.2
    min_token_entropy: float = 4.8


OTHER_SCRIPT = "Other"
# Vocabulary coverage is best for Latin and fair for Cyrillic; short tokens and byte fallbacks are normal elsewhere.
SCRIPT_THRESHOLDS = {
    "Latin": QualityThresholds(),
    "Cyrillic": QualityThresholds(min_chars_per_token=1.2),
    "Greek": QualityThresholds(0.6, 4.0, 0.3, 3.5),
    "Arabic": QualityThresholds(0.6, 4.0, 0.3, 3.3),
    "Hebrew": QualityThresholds(0.6, 4.0, 0.3, 3.3),
    "Han": QualityThresholds(0.5, 3.0, 0.6, 4.5),
    OTHER_SCRIPT: QualityThresholds(0.25, 4.0, 1.0, 2.0),
}
# Regex character class per script. Kana and Hangul are grouped with Han; text without letters defaults to Latin.
_SCRIPT_CLASSES = {script: rf"\p{{{script}}}" for script in SCRIPT_THRESHOLDS} | {
    "Han": r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Hangul}]",
    OTHER_SCRIPT: r"\p{L}",
}


def measure_quality(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Add the ``QUALITY_METRICS_SCHEMA`` columns. All numeric metrics are 0 for text with no words.

    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, and ``n_repeat_words`` counts words
    covered by n-grams that occur more than once in the text. ``script`` is the script with the most letters,
    with ties broken by ``SCRIPT_THRESHOLDS`` order. Null text is treated as empty, and long text is never
    truncated. Rows are processed independently, so duplicates are preserved and empty input gives empty
    output. Existing output columns are overwritten.
    """
    byte_bpe = ByteBpe.from_file(vocabulary_path(BYTE_BPE_FILE, tokenizer_dir))
    sp_model = sentencepiece.SentencePieceProcessor(
        model_proto=vocabulary_path(PIECE_FILE, tokenizer_dir).read_bytes()
    )
    is_fallback = np.array(
        [
            sp_model.is_byte(piece) or sp_model.is_unknown(piece)
            for piece in range(len(sp_model))
        ]
    )
    script_lookup = _build_script_lookup()

    def compute_metrics(batch: pa.RecordBatch) -> Columns:
        words = Words(batch["text"])
        unique_words = words.vocabulary.cast(pa.string())

        def sum_per_text(word_values: pa.Array) -> np.ndarray:
            return words.per_text(word_values.to_numpy()[words.ids])

        word_pieces = _encode_pieces(sp_model, unique_words)
        tokens = word_pieces.take(words.ids).flatten().to_numpy()
        n_pieces = sum_per_text(pc.list_value_length(word_pieces))
        n_bpe_tokens = sum_per_text(
            pc.list_value_length(
                byte_bpe.encode_words(
                    pc.binary_join_element_wise("", unique_words, " ")
                )
            )
        )
        n_chars = sum_per_text(
            pc.utf8_length(
                pc.replace_substring_regex(unique_words, r"[^\pL\pM\pN]+", "")
            )
        )
        return {
            "n_words": words.counts,
            "word_chars": sum_per_text(pc.utf8_length(unique_words)),
            "n_symbols": sum_per_text(pc.count_substring_regex(unique_words, SYMBOLS)),
            "n_dup_lines": _count_duplicate_lines(words),
            "n_repeat_words": _count_repeated_words(words),
            "script": _detect_dominant_scripts(words, script_lookup),
            "chars_per_token": n_chars
            / np.maximum(np.minimum(n_pieces, n_bpe_tokens), 1),
            "fallback_share": segment_sums(
                is_fallback[tokens], lengths_to_offsets(n_pieces)
            )
            / np.maximum(n_pieces, 1),
            "token_entropy": _collision_entropy(tokens, n_pieces),
        }

    return annotate(docs, compute_metrics, QUALITY_METRICS_SCHEMA)


def apply_quality_rules(
    metrics_df: DataFrame,
    by_language: Mapping[str, QualityThresholds] | None = None,
    by_script: Mapping[str, QualityThresholds] | None = None,
) -> DataFrame:
    """Add ``base_failed``, the ``rejections`` array and ``kept`` to the output of :func:`measure_quality`.

    Short or repetitive text fails the base rules regardless of script or language. Thresholds are looked up
    by ``lang`` in ``by_language``. If ``lang`` is null or not listed, they are looked up by script in
    ``by_script``, falling back to ``SCRIPT_THRESHOLDS``. A metric equal to its threshold passes.
    """
    thresholds = _lookup_thresholds("script", SCRIPT_THRESHOLDS | dict(by_script or {}))
    if by_language:
        thresholds = F.coalesce(_lookup_thresholds("lang", by_language), thresholds)
    is_short = F.col("n_words") < MIN_WORDS
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    rules = {
        "few_words": is_short,
        "repeats": is_repetitive,
        "short_tokens": F.col("chars_per_token") < thresholds.min_chars_per_token,
        "long_tokens": F.col("chars_per_token") > thresholds.max_chars_per_token,
        "byte_fallback": F.col("fallback_share") > thresholds.max_fallback_share,
        "low_entropy": F.col("token_entropy") < thresholds.min_token_entropy,
    }
    rejections = F.array_compact(
        F.array(*[F.when(failed, name) for name, failed in rules.items()])
    )
    result_cols = {
        "base_failed": is_short | is_repetitive,
        "rejections": rejections,
        "kept": F.size(rejections) == 0,
    }
    return metrics_df.withColumns(result_cols)


def fit_thresholds(
    metrics_df: DataFrame, tolerance: float = 0.25, min_documents: int = 100
) -> dict[str, QualityThresholds]:
    """Fit thresholds within ``tolerance`` of the median metrics for each ``lang`` with enough documents.

    Use this when the script defaults do not suit a language. Assumes most of its documents are good quality.
    """
    medians = [
        F.percentile_approx(name, 0.5)
        for name in ("chars_per_token", "fallback_share", "token_entropy")
    ]
    eligible_docs = metrics_df.filter(
        F.col("lang").isNotNull() & (F.col("n_words") >= MIN_WORDS)
    )
    lang_stats = eligible_docs.groupBy("lang").agg(
        *medians, F.count("*").alias("texts")
    )
    return {
        lang: QualityThresholds(
            chars * (1 - tolerance),
            chars / (1 - tolerance),
            fallback + tolerance,
            entropy * (1 - tolerance),
        )
        for lang, chars, fallback, entropy, _ in lang_stats.filter(
            F.col("texts") >= min_documents
        ).collect()
    }


def _lookup_thresholds(
    key_col: str, thresholds_by_key: Mapping[str, QualityThresholds]
) -> Column:
    def to_struct(thresholds: QualityThresholds) -> Column:
        return F.struct(
            *[
                F.lit(float(value)).alias(name)
                for name, value in asdict(thresholds).items()
            ]
        )

    return F.create_map(
        *chain.from_iterable(
            (F.lit(key), to_struct(thresholds))
            for key, thresholds in thresholds_by_key.items()
        )
    )[F.col(key_col)]


def _encode_pieces(
    sp_model: sentencepiece.SentencePieceProcessor, unique_words: pa.Array
) -> pa.ListArray:
    words = unique_words.to_numpy(zero_copy_only=False).tolist()
    return pa.array(sp_model.encode(words, num_threads=1), pa.list_(pa.int32()))


def _collision_entropy(tokens: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Compute collision entropy per text, with add-one smoothing to keep it finite when no token repeats."""
    sorted_keys = np.sort(lengths_to_parent_indices(counts) << 32 | tokens)
    starts, frequencies = run_starts_and_lengths(run_start_mask(sorted_keys))
    collisions = np.bincount(
        sorted_keys[starts] >> 32, frequencies * (frequencies - 1) / 2, len(counts)
    )
    return np.log2((counts * (counts - 1) / 2 + 1) / (collisions + 1))


def _build_script_lookup() -> np.ndarray:
    """Build a lookup table from code point to script id. Non-letters map to ``len(_SCRIPT_CLASSES)``."""
    characters = "".join(map(chr, range(0x32400)))
    script_ids = np.full(len(characters), len(_SCRIPT_CLASSES), np.uint8)
    for script_id, char_class in reversed(list(enumerate(_SCRIPT_CLASSES.values()))):
        for match in regex.finditer(rf"(?:(?=\p{{L}}){char_class})+", characters):
            script_ids[match.start() : match.end()] = script_id
    return script_ids


def _detect_dominant_scripts(words: Words, script_lookup: np.ndarray) -> list[str]:
    names, scripts = list(_SCRIPT_CLASSES), []
    for text in bytes_to_strings(words.data, words.byte_offsets).to_pylist():
        code_points = np.frombuffer(
            b"" if text.isascii() else text.decode(errors="ignore").encode("utf-32-le"),
            "<u4",
        )
        scripts.append(
            names[
                np.bincount(script_lookup.take(code_points, mode="clip"), minlength=1)[
                    : len(names)
                ].argmax()
            ]
        )
    return scripts


def _count_duplicate_lines(words: Words) -> np.ndarray:
    line_offsets = np.append(0, np.flatnonzero(words.data == ord("\n")) + 1)
    first_word_idx = words.starts.searchsorted(line_offsets)
    non_blank_lines = np.flatnonzero(np.diff(first_word_idx))
    line_ids = (
        bytes_to_strings(words.data, line_offsets)
        .dictionary_encode()
        .indices.to_numpy()
    )
    sorted_keys = np.sort(
        words.text_of[first_word_idx[non_blank_lines]] << 32 | line_ids[non_blank_lines]
    )
    return np.bincount(
        sorted_keys[~run_start_mask(sorted_keys)] >> 32, minlength=len(words.counts)
    )


def _count_repeated_words(words: Words) -> np.ndarray:
    starts = words.window_starts(REPEAT_WINDOW_WORDS)
    hashes = ngram_hashes(
        mix_hash64(words.text_of << 32 | words.ids), REPEAT_WINDOW_WORDS
    )[starts]
    order = np.argsort(hashes)
    _, frequencies = run_starts_and_lengths(run_start_mask(hashes[order]))
    repeat_starts = starts[order[(frequencies > 1).repeat(frequencies)]]
    return words.per_text(
        interval_mask(repeat_starts, repeat_starts + REPEAT_WINDOW_WORDS, len(words))
    )
