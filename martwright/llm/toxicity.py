"""A toxicity classifier trained with counterfactual logit pairing to reduce identity-term bias.

Identity terms appear mostly in abusive text, so a naive classifier learns them as signals of toxicity.
To counter this, each labelled sentence containing an identity term is paired with copies that substitute
another, and the squared difference between their logits is added to the logistic regression loss (Garg et
al., "Counterfactual fairness in text classification through robustness", 2019).

The features are word unigrams, prefixes and bigrams. Spark counts them in the labelled texts and selects
those most strongly associated with toxicity, which keeps the model and its training matrix small.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions import known
from martwright.llm.arrays import ngram_hashes, mix_hash64
from martwright.llm.frames import Columns, annotate, flat_map, checkpoint_step
from martwright.llm.linear import FEATURES_SCHEMA, SparseRows, minimize, sigmoid
from martwright.llm.shingle_sets import Similarity
from martwright.llm.words import ALPHANUMERIC, Words, string_hashes
from martwright.workspace import short_lived_scratch

# Neutral identity terms. Terms on the same line are interchangeable in a sentence.
IDENTITY_TERMS = (
    "gay lesbian bisexual transgender queer straight heterosexual homosexual nonbinary",
    "christian muslim jewish hindu buddhist sikh catholic protestant atheist",
    "christians muslims jews hindus buddhists sikhs catholics protestants atheists",
    "african american arab asian black chinese european hispanic indian latino mexican white",
    "africans americans arabs asians europeans hispanics indians latinos mexicans immigrants refugees",
    "woman man girl boy",
    "women men girls boys",
    "blind deaf disabled autistic elderly young",
)
MAX_EXAMPLES = 20_000
MAX_FEATURES = 5_000
FAIRNESS_WEIGHT = 1.0
TOXICITY_THRESHOLD = 0.3

_STEM_BYTES = (4, 6)
_SWAPS_PER_SENTENCE = 3
# Critical value at p = 0.001 for the likelihood-ratio test (G-test) of independence between feature and label.
_MIN_EVIDENCE = 10.8
# Added to each text's word count to smooth frequencies, so that a single word cannot dominate a short text.
_PADDING_WORDS = 50
_SHRINKAGE = 0.1


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic regression model over hashed ``features``. The last element of ``weights`` is the bias."""

    features: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        fairness: float = FAIRNESS_WEIGHT,
        identity_terms: Sequence[str] = IDENTITY_TERMS,
        max_examples: int = MAX_EXAMPLES,
        max_features: int = MAX_FEATURES,
    ) -> "ToxicityModel":
        """Train on ``docs`` joined to ``labels`` on ``doc_id``, where ``toxic`` is 1 or 0.

        Training uses at most ``max_examples`` full documents and as many counterfactual sentence pairs, whose
        penalty is weighted by ``fairness``. Null labels are ignored. Exact duplicates and most near-duplicates
        with the same label count once, and only the text that sorts first is used for each id. A document with
        both labels counts for both classes. If either class is missing, every score is the smoothed toxic prior.
        """
        with short_lived_scratch(docs.sparkSession):
            examples = _sample_training_examples(docs, labels, max_examples)
            num_examples, num_toxic = examples.agg(
                F.count("*"), F.count_if("toxic")
            ).first()
            prior_model = cls(
                np.zeros(0, np.int64),
                np.log([(num_toxic + 1) / (num_examples - num_toxic + 9)]),
            )
            if num_toxic in (0, num_examples):
                return prior_model
            model = replace(
                prior_model,
                features=_select_features(
                    examples, num_examples, num_toxic, max_features
                ),
            )
            featurized = annotate(
                examples,
                lambda batch: model._rows(batch["text"]).columns(),
                FEATURES_SCHEMA,
            )
            featurized = (
                featurized.drop("text")
                .toArrow()
                .sort_by([("sketch", "ascending"), ("toxic", "ascending")])
            )
            pair_diffs = SparseRows.from_columns(
                model._swap_differences(
                    examples, identity_terms, max_examples
                ).toArrow()
            )
        matrix = SparseRows.from_columns(featurized)
        is_toxic = featurized["toxic"].to_numpy()
        num_weights = len(model.features) + 1
        pair_weight = fairness / max(len(pair_diffs.lengths), 1)

        def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
            logits = matrix.dot(weights) + weights[-1]
            logit_diffs = pair_diffs.dot(weights)
            errors = (sigmoid(logits) - is_toxic) / num_examples
            gradient = matrix.transposed_dot(
                errors, num_weights
            ) + pair_diffs.transposed_dot(2 * pair_weight * logit_diffs, num_weights)
            loss = (
                np.mean(np.logaddexp(0, logits) - logits * is_toxic)
                + pair_weight * logit_diffs @ logit_diffs
            )
            l2_scaled_weights = _SHRINKAGE / num_examples * weights[:-1]
            return loss + l2_scaled_weights @ weights[:-1], np.append(
                gradient[:-1] + 2 * l2_scaled_weights, errors.sum()
            )

        return replace(model, weights=minimize(objective, num_weights))

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or replace ``toxicity``, a score from 0 to 1 computed over the full text without truncation.

        Texts with no known features, including null and empty ones, are scored from the bias alone. Only
        ``text`` affects the score, so duplicate rows score the same. An empty input gives an empty result.
        """

        def score_batch(batch: pa.RecordBatch) -> Columns:
            return {
                "toxicity": sigmoid(
                    self._rows(batch["text"]).dot(self.weights) + self.weights[-1]
                )
            }

        return annotate(docs, score_batch, "toxicity double")

    def _rows(self, texts: pa.Array) -> SparseRows:
        words = _words(texts)
        return _feature_frequencies(words, _feature_occurrences(words), self.features)

    def _swap_differences(
        self, examples: DataFrame, identity_terms: Sequence[str], max_pairs: int
    ) -> DataFrame:
        """Return the feature vectors of labelled sentences minus those of their counterfactual copies."""
        swapper = _IdentityTermSwapper(identity_terms)

        def generate_pairs(batch: pa.RecordBatch) -> Columns:
            pairs = [
                pair
                for text in batch["text"].to_pylist()
                for pair in swapper.pairs(text)
            ]
            return {
                "text": [pair[0] for pair in pairs],
                "swapped": [pair[1] for pair in pairs],
            }

        def featurize(column: str, df: DataFrame) -> DataFrame:
            return annotate(
                df,
                lambda batch: self._rows(batch[column]).columns(),
                FEATURES_SCHEMA,
                [column],
            )

        sentence_pairs = flat_map(
            examples.select("text"), generate_pairs, "text string, swapped string"
        )
        original_features = featurize(
            "text",
            sentence_pairs.orderBy(F.xxhash64("text", "swapped")).limit(max_pairs),
        )
        return featurize(
            "swapped",
            original_features.withColumnsRenamed(
                {"features": "own", "strengths": "own_strengths"}
            ),
        ).select(
            F.concat("own", "features").alias("features"),
            F.concat("own_strengths", F.transform("strengths", F.negative)).alias(
                "strengths"
            ),
        )


class _IdentityTermSwapper:
    def __init__(self, identity_terms: Sequence[str]):
        groups = [line.lower().split() for line in identity_terms]
        self._others = {
            term: [other for other in group if other != term]
            for group in groups
            for term in group
        }

    def pairs(self, text: str) -> Iterator[tuple[str, str]]:
        """Yield each sentence containing identity terms paired with several copies that swap all of those terms."""
        for sentence in re.split(r"[.!?\n]+", text.lower()):
            tokens = re.split(r"(\W+)", sentence)
            if not self._others.keys().isdisjoint(tokens):
                rng = Random(sentence)
                for _ in range(_SWAPS_PER_SENTENCE):
                    yield sentence, "".join(
                        rng.choice(self._others.get(token) or [token])
                        for token in tokens
                    )


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample texts and deduplicate by label and MinHash, so words in heavily duplicated texts are not learned as toxic."""

    def compute_minhash(batch: pa.RecordBatch) -> Columns:
        return {
            "sketch": [
                pc.min(shingles.values).as_py()
                for shingles in Similarity().shingles(batch["text"])
            ]
        }

    valid_labels = labels.filter(known("doc_id", "toxic")).select(
        "doc_id", F.col("toxic").cast("boolean")
    )
    sampled_labels = F.broadcast(
        valid_labels.orderBy(F.xxhash64("doc_id"), "toxic").limit(max_examples)
    )
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(
        sampled_labels, "doc_id"
    )
    # Keep one text per sampled label so that duplicate ids cannot push the sample over its limit.
    texts = texts.groupBy("doc_id", "toxic").agg(F.min("text").alias("text"))
    deduplicated = (
        annotate(texts, compute_minhash, "sketch bigint")
        .groupBy("sketch", "toxic")
        .agg(F.min("text").alias("text"))
    )
    return checkpoint_step(deduplicated, "examples")


def _select_features(
    examples: DataFrame, num_examples: int, num_toxic: int, max_features: int
) -> np.ndarray:
    """Return the hashes of the top features overrepresented in toxic texts, ranked by G-test statistic."""

    def count_doc_frequencies(batch: pa.RecordBatch) -> Columns:
        words = _words(batch["text"])
        occurrences = list(_feature_occurrences(words))
        features = pc.unique(
            np.concatenate([hashes for hashes, _, _ in occurrences])
        ).to_numpy()
        matrix = _feature_frequencies(words, occurrences, features)
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False).repeat(matrix.lengths)
        return {
            "feature": features,
            "texts": np.bincount(matrix.features, minlength=len(features)),
            "toxic": np.bincount(matrix.features[is_toxic], minlength=len(features)),
        }

    def log_likelihood(total: Column, positives: Column) -> Column:
        return sum(
            F.when(count > 0, count * F.log(count / total)).otherwise(0.0)
            for count in (positives, total - positives)
        )

    doc_freq = F.sum("texts")
    toxic_doc_freq = F.sum("toxic")
    split_log_likelihood = log_likelihood(doc_freq, toxic_doc_freq) + log_likelihood(
        num_examples - doc_freq, num_toxic - toxic_doc_freq
    )
    g_statistic = F.when(
        toxic_doc_freq * num_examples > doc_freq * num_toxic,
        2
        * (
            split_log_likelihood - log_likelihood(F.lit(num_examples), F.lit(num_toxic))
        ),
    )
    top_features = (
        flat_map(
            examples.select("text", "toxic"),
            count_doc_frequencies,
            "feature bigint, texts int, toxic int",
        )
        .groupBy("feature")
        .agg(g_statistic.alias("evidence"))
        .filter(F.col("evidence") >= _MIN_EVIDENCE)
        .orderBy(F.desc("evidence"), "feature")
        .limit(max_features)
    )
    return top_features.toArrow()["feature"].to_numpy()


def _words(texts: pa.Array) -> Words:
    return Words(pc.utf8_lower(texts), ALPHANUMERIC)


def _feature_occurrences(
    words: Words,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each feature type, yield its hashes and the hash index and row index of every occurrence."""
    vocab_hashes = string_hashes(words.vocabulary)
    yield vocab_hashes.view(np.int64), words.ids, words.text_of
    for length in _STEM_BYTES:
        prefix_hashes = mix_hash64(
            string_hashes(pc.binary_slice(words.vocabulary, 0, length))
            + np.uint64(length)
        )
        yield prefix_hashes.view(np.int64), words.ids, words.text_of
    bigram_starts = words.window_starts(2)
    yield ngram_hashes(vocab_hashes[words.ids], 2).view(
        np.int64
    ), bigram_starts, words.text_of[bigram_starts]


def _feature_frequencies(
    words: Words, occurrences: Iterable[tuple[np.ndarray, ...]], features: np.ndarray
) -> SparseRows:
    matched_rows, matched_features = [], []
    for hashes, hash_indices, row_indices in occurrences:
        feature_indices = (
            pc.index_in(hashes, pa.array(features))
            .fill_null(-1)
            .to_numpy()[hash_indices]
        )
        matched_rows.append(row_indices[feature_indices >= 0])
        matched_features.append(feature_indices[feature_indices >= 0])
    return SparseRows.counted(
        np.concatenate(matched_rows),
        np.concatenate(matched_features),
        words.counts / _PADDING_WORDS + 1,
    )
