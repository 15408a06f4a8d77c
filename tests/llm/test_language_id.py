"""Tests for language identification on held-out texts in synthetic languages, some of them closely related."""

import random

import pytest
from pyspark.sql import functions as F

from martwright.llm.language_id import UNDETERMINED, LanguageModel
from tests.llm.texts import EDGE_CASE_TEXTS

FAMILIES = {"north": "aa ab ac", "south": "ba bb"}
# Syllables per language. Languages in the same family share all but two.
SYLLABLES = {
    "aa": "sk tr en ur ald vik og ja",
    "ab": "sk tr en ur ald vik øy hv",
    "ac": "sk tr en ur ald vik ij oe",
    "ba": "la mi to ra ne so ção lh",
    "bb": "la mi to ra ne so ción ñ",
    "zz": "жа ко ли ны",
}
LABELLED_SCHEMA = "text string, lang string"


def make_labelled_texts(
    texts_per_language: int, num_words: int, seed: int
) -> list[tuple[str, str]]:
    rng = random.Random(seed)
    return [
        (
            " ".join(
                "".join(rng.choices(syllables.split(), k=3)) for _ in range(num_words)
            ),
            lang,
        )
        for lang, syllables in SYLLABLES.items()
        for _ in range(texts_per_language)
    ]


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    invalid_rows = [(None, "xx"), ("123", "xx"), ("no label", None)]
    duplicate_rows = [("sk sk sk", "ab")] * 500
    return LanguageModel.fit(
        spark.createDataFrame(
            make_labelled_texts(150, 25, seed=1) + invalid_rows + duplicate_rows,
            LABELLED_SCHEMA,
        ),
        FAMILIES,
        60,
    )


def test_pairwise_classifiers_are_trained_only_within_or_between_families(model):
    assert model.languages == {
        "north": ["aa", "ab", "ac"],
        "south": ["ba", "bb"],
        "other": ["zz"],
    }
    assert len(model.machines) == 3 + 3 + 1


def test_distinguishes_related_languages_in_held_out_texts(model, frame):
    predictions = model.predict(
        frame(
            make_labelled_texts(50, 15, seed=2)
            + make_labelled_texts(1, 30_000, seed=3),
            LABELLED_SCHEMA,
        )
    ).collect()
    assert all(
        row.lang in model.languages[row.family] and 0 <= row.lang_score <= 1
        for row in predictions
    )
    assert sum(row.lang_pred == row.lang for row in predictions) >= 0.98 * len(
        predictions
    )


def test_prediction_uses_full_text_not_just_prefix(model, documents):
    prefix = make_labelled_texts(1, 500, seed=4)[0][0]
    body = make_labelled_texts(1, 20_000, seed=5)[3][0]
    assert model.predict(documents([f"{prefix} {body}"])).first().lang_pred == "ba"


def test_only_texts_without_letters_are_undetermined(model, documents):
    docs = documents([*EDGE_CASE_TEXTS, (None, "x"), (None, "x")]).withColumn(
        "lang_pred", F.lit(1)
    )
    predictions = model.predict(docs).collect()
    assert len(predictions) == len(EDGE_CASE_TEXTS) + 2
    for row in predictions:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in SYLLABLES
        else:
            assert (row.lang_pred, row.lang_score) == (UNDETERMINED, 0)


@pytest.mark.parametrize(
    ("rows", "expected"), [([], UNDETERMINED), ([("hello", "en")], "en")]
)
def test_handles_empty_or_single_language_training_set(
    frame, documents, rows, expected
):
    model = LanguageModel.fit(frame(rows, LABELLED_SCHEMA))
    assert model.predict(documents(["anything"])).first().lang_pred == expected
    assert model.predict(documents([])).collect() == []
