"""Test tokenizer metrics against reference libraries, and quality rules on prose and noise. All texts are synthetic."""

import math
import random
from collections import Counter

import pytest
import regex
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from martwright.llm.bpe import BYTE_BPE_FILE, vocabulary_path
from martwright.llm.fertility import (
    PIECE_FILE,
    QualityThresholds,
    fit_thresholds,
    apply_quality_rules,
    measure_quality,
)
from tests.llm.texts import EDGE_CASE_TEXTS, blank_separated, make_random_text

ENGLISH = (
    "The harbour was quiet when we arrived, and most boats had already left for open water. An old keeper showed "
    "us around his lighthouse, explaining how each lens must be polished before winter storms begin."
)
PROSE = {
    "Latin": ENGLISH,
    "Cyrillic": (
        "Утром мы вышли из дома и пошли к реке, где рыбаки уже готовили свои лодки. Погода была тихой, а над "
        "водой поднимался лёгкий туман, который скоро исчез под лучами солнца."
    ),
    "Greek": (
        "Το πρωί φύγαμε από το σπίτι και περπατήσαμε προς το λιμάνι, όπου οι ψαράδες ετοίμαζαν τις βάρκες τους. "
        "Ο καιρός ήταν ήσυχος και μια ελαφριά ομίχλη σκέπαζε τη θάλασσα."
    ),
    "Other": (
        "सुबह हम घर से निकले और नदी की ओर चले जहाँ मछुआरे अपनी नावें तैयार कर रहे थे। मौसम शांत था और पानी के "
        "ऊपर हल्का कोहरा छाया हुआ था।"
    ),
}


def get_quality_verdicts(documents, texts: list) -> list:
    return (
        apply_quality_rules(measure_quality(documents(texts))).sort("doc_id").collect()
    )


def test_metrics_match_reference_tokenizers(documents):
    sp_model = sentencepiece.SentencePieceProcessor(
        model_file=str(vocabulary_path(PIECE_FILE))
    )
    byte_bpe = Tokenizer.from_file(str(vocabulary_path(BYTE_BPE_FILE)))
    for row in get_quality_verdicts(
        documents, [*EDGE_CASE_TEXTS, *PROSE.values(), make_random_text(30_000, seed=1)]
    ):
        words = blank_separated(row.text)
        tokens = [token for word in sp_model.encode(words) for token in word]
        pretokenized = [
            "".join(
                part for part, _ in byte_bpe.pre_tokenizer.pre_tokenize_str(f" {word}")
            )
            for word in words
        ]
        min_tokens = min(
            len(tokens),
            sum(len(byte_bpe.model.tokenize(word)) for word in pretokenized),
        )
        equal_pairs = sum(math.comb(count, 2) for count in Counter(tokens).values())
        assert row.chars_per_token * min_tokens == pytest.approx(
            len(regex.findall(r"[\pL\pM\pN]", row.text or ""))
        )
        assert row.fallback_share * len(tokens) == pytest.approx(
            sum(map(sp_model.is_byte, tokens))
        )
        assert row.token_entropy == pytest.approx(
            math.log2((math.comb(len(tokens), 2) + 1) / (equal_pairs + 1))
        )


def test_prose_passes_per_script_thresholds(documents):
    results = get_quality_verdicts(documents, list(PROSE.values()))
    assert [(row.script, row.rejections, row.kept) for row in results] == [
        (script, [], True) for script in PROSE
    ]


def test_each_noise_type_fails_expected_rule(documents):
    rng, words = random.Random(0), ENGLISH.split()
    long_words = "information development international government environment organization performance".split()
    noise_by_rule = {
        "few_words": " ".join(words[:19]),
        "repeats": f"{ENGLISH} {ENGLISH}",
        "short_tokens": " ".join(
            word + "".join(rng.choices("#$%&*", k=5)) for word in words
        ),
        "long_tokens": " ".join(rng.choices(long_words, k=40)),
        "byte_fallback": " ".join(
            word + chr(0xE000 + rng.randrange(999)) for word in words
        ),
        "low_entropy": " | ".join(words),
    }
    for rule, row in zip(
        noise_by_rule, get_quality_verdicts(documents, list(noise_by_rule.values()))
    ):
        assert rule in row.rejections and not row.kept
        assert row.base_failed == (rule in ("few_words", "repeats"))


def test_base_rule_thresholds_are_inclusive(documents):
    def make_repeated_text(n_filler_words: int) -> str:
        return " ".join([*"abcdefghi", *map(str, range(n_filler_words)), *"abcdefghi"])

    results = get_quality_verdicts(
        documents,
        [make_random_text(20, seed=1), make_repeated_text(42), make_repeated_text(41)],
    )
    assert [(row.n_repeat_words, row.base_failed) for row in results] == [
        (0, False),
        (18, False),
        (18, True),
    ]


def test_supports_per_language_thresholds(documents):
    docs = documents([ENGLISH] * 3 + [make_random_text(60, seed=1), ENGLISH])
    metrics = measure_quality(
        docs.withColumns(
            {"lang": F.when(F.col("doc_id") < 4, "en"), "kept": F.lit("mine")}
        )
    )

    def get_kept_flags(thresholds: dict) -> list[bool]:
        return [
            row.kept
            for row in apply_quality_rules(metrics, thresholds).sort("doc_id").collect()
        ]

    assert get_kept_flags({"en": QualityThresholds(min_chars_per_token=6)}) == [
        False,
        False,
        False,
        False,
        True,
    ]
    assert get_kept_flags(fit_thresholds(metrics, min_documents=4)) == [
        True,
        True,
        True,
        False,
        True,
    ]
    assert fit_thresholds(metrics, min_documents=5) == {}


def test_handles_duplicate_rows_and_empty_input(documents):
    assert [
        row.kept for row in get_quality_verdicts(documents, [(None, ENGLISH)] * 2)
    ] == [True, True]
    assert get_quality_verdicts(documents, []) == []
