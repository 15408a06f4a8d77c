"""Tests for the toxicity classifier on synthetic comments where some identity terms mostly co-occur with insults."""

import random

import pytest
from pyspark.sql import functions as F

from martwright.llm.toxicity import TOXICITY_THRESHOLD, ToxicityModel
from martwright.operators.sizing import local_table
from tests.llm.texts import EDGE_CASE_TEXTS, make_random_text

INSULTS = ["nitwit", "dullard", "blockhead", "buffoon"]
ATTACKED = ["gay", "muslim"]
OTHERS = ["straight", "christian"]
LABEL_SCHEMA = "doc_id bigint, toxic int"


def make_labelled_comments(
    count: int, seed: int, veiled: float = 0.0
) -> list[tuple[str, int]]:
    """Generate (text, label) pairs. A ``veiled`` fraction of toxic comments has an identity term but no insult."""
    rng, comments = random.Random(seed), []
    for _ in range(count):
        is_toxic = rng.random() < 0.25
        group = rng.choice(ATTACKED if is_toxic and rng.random() < 0.8 else OTHERS)
        noun = rng.choice(
            INSULTS
            if is_toxic and rng.random() >= veiled
            else ["neighbour", "teacher", "friend"]
        )
        comments.append(
            (
                f"{make_random_text(6, rng.random())}. That {group} {noun} {make_random_text(4, rng.random())}",
                int(is_toxic),
            )
        )
    return comments


@pytest.fixture(scope="module")
def models(spark, documents) -> dict[str, ToxicityModel]:
    texts, labels = zip(
        *make_labelled_comments(600, seed=1, veiled=0.3),
        ("unlabelled", None),
        (None, 0),
    )
    docs = documents(texts)
    labels_df = local_table(
        spark, [*enumerate(labels), (None, 1), (0, labels[0])], LABEL_SCHEMA
    )
    return {
        "fair": ToxicityModel.fit(docs, labels_df),
        "plain": ToxicityModel.fit(docs, labels_df, fairness=0),
    }


def get_toxicity_scores(model: ToxicityModel, docs) -> list[float]:
    return [row.toxicity for row in model.score(docs).sort("doc_id").collect()]


def test_classifies_held_out_comments_correctly(spark, documents):
    texts, labels = zip(
        *make_labelled_comments(600, seed=1), *make_labelled_comments(200, seed=2)
    )
    model = ToxicityModel.fit(
        documents(texts), local_table(spark, enumerate(labels[:600]), LABEL_SCHEMA)
    )
    assert [
        int(score >= TOXICITY_THRESHOLD)
        for score in get_toxicity_scores(model, documents(texts[600:]))
    ] == list(labels[600:])


def test_fairness_penalty_removes_false_positives_on_neutral_mentions(
    models, documents
):
    neutral_docs = documents(
        [f"My aunt is {group.title()}" for group in ATTACKED + OTHERS]
    )
    baseline_scores = get_toxicity_scores(models["plain"], neutral_docs)
    fair_scores = get_toxicity_scores(models["fair"], neutral_docs)
    assert min(baseline_scores[:2]) >= TOXICITY_THRESHOLD > max(fair_scores)
    assert (
        max(fair_scores) - min(fair_scores)
        < (max(baseline_scores) - min(baseline_scores)) / 10
    )


def test_scores_edge_cases_and_detects_insults_at_end_of_long_text(models, documents):
    long_text = make_random_text(100_000, seed=1)
    docs = documents(
        [
            *EDGE_CASE_TEXTS,
            long_text,
            long_text + " nitwit dullard" * 5_000,
            (None, "x"),
            (None, "x"),
        ]
    )
    *benign_scores, toxic_score = get_toxicity_scores(
        models["fair"], docs.withColumn("toxicity", F.lit("mine"))
    )
    assert len(benign_scores) == len(EDGE_CASE_TEXTS) + 3
    assert (
        0 < min(benign_scores)
        and max(benign_scores) < TOXICITY_THRESHOLD <= toxic_score <= 1
    )


def test_does_not_overfit_to_near_duplicate_toxic_texts(spark, documents):
    repeated_text = make_random_text(300, seed=3, vocabulary=10**6)
    texts, labels = zip(
        *make_labelled_comments(300, seed=1),
        *[(f"{repeated_text} nitwit n{i}", 1) for i in range(150)],
    )
    model = ToxicityModel.fit(
        documents(texts), local_table(spark, enumerate(labels), LABEL_SCHEMA)
    )
    assert (
        get_toxicity_scores(
            model, documents([" ".join(sorted(repeated_text.split())[:40])])
        )[0]
        < TOXICITY_THRESHOLD
    )


def test_duplicate_ids_do_not_inflate_training_sample(frame, documents):
    docs = documents([(1, make_random_text(20, seed)) for seed in range(200)])
    all_rows_model, single_row_model = (
        ToxicityModel.fit(df, frame([(1, 1)], LABEL_SCHEMA))
        for df in (docs, docs.limit(1))
    )
    assert all_rows_model.weights.tolist() == single_row_model.weights.tolist()


@pytest.mark.parametrize(
    "marks", [[], [0, 0], [0, 1]], ids=["no labels", "one kind", "too few"]
)
def test_scores_are_constant_with_insufficient_training_data(frame, documents, marks):
    docs = documents(["kind words", "harsh words"])
    model = ToxicityModel.fit(docs, frame(list(enumerate(marks)), LABEL_SCHEMA))
    first, second = get_toxicity_scores(model, docs)
    assert 0 < first == second < 1
    assert get_toxicity_scores(model, documents([])) == []
