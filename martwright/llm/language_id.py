"""Two-stage language identification: predict the language family, then the language within that family.

Both stages use one-vs-one linear support vector machines (SVMs) over hashed byte n-grams. A classifier for
two similar languages is trained only on their texts, so its weights focus on the features that distinguish
them (Goutte, Léger and Carpuat, "The NRC system for discriminating similar languages", 2014). Each
classifier is trained in its own task, and prediction requires no shuffle.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martwright.llm.arrays import lengths_to_parent_indices, strings_to_bytes
from martwright.llm.frames import (
    Columns,
    annotate,
    literal_table,
    map_groups,
    checkpoint_step,
)
from martwright.llm.linear import FEATURES_SCHEMA, SparseRows, fit_svm, sigmoid

UNDETERMINED = "und"
# ISO 639-1 codes by family. Unlisted languages are grouped into one additional family.
FAMILIES = {
    "germanic": "af da de en is nb nl nn no sv",
    "romance": "ca es fr gl it la pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "indo-iranian": "bn fa gu hi mr ne pa ps ur",
    "uralic": "et fi hu",
    "turkic": "az kk ky tr uz",
    "semitic": "am ar he mt",
    "austronesian": "id jv ms tl",
}
EXAMPLES_PER_SIDE = 1_000
MAX_MACHINES = 1_000
COST = 5.0

_FEATURE_BITS = 15
_GRAM_BYTES = (2, 4)
# Slope of the sigmoid that maps a margin to a confidence. At the support vectors' margin the confidence is 0.98.
_CONFIDENCE_SLOPE = 4.0
_FAMILY_CLASSIFIER_KEY = ""


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier holding each family's languages and SVM weights by (group, positive class, negative class)."""

    languages: Mapping[str, Sequence[str]]
    machines: Mapping[tuple[str, str, str], np.ndarray]

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        families: Mapping[str, str] = FAMILIES,
        examples_per_class: int = EXAMPLES_PER_SIDE,
        cost: float = COST,
    ) -> "LanguageModel":
        """Train on deduplicated ``text`` and ``lang`` pairs, ignoring rows with a null language or no letters.

        Every language is included, however rare. Each pairwise classifier samples at most ``examples_per_class``
        full texts per class. When the class is a family, that quota is split evenly among its languages.
        """
        valid_df = labelled.select("text", "lang").filter(
            F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
        )
        counts = dict(
            valid_df.groupBy("lang")
            .agg(F.approx_count_distinct("text"))
            .take(MAX_MACHINES)
        )
        family_by_code = {
            code: family for family, codes in families.items() for code in codes.split()
        }
        languages = defaultdict(list)
        for lang in sorted(counts):
            languages[
                family_by_code.get(
                    lang.lower().replace("_", "-").partition("-")[0], "other"
                )
            ].append(lang)
        classes_by_group = {_FAMILY_CLASSIFIER_KEY: list(languages), **languages}
        classifier_keys = [
            (group, *pair)
            for group, classes in classes_by_group.items()
            for pair in combinations(classes, 2)
        ]
        if len(classifier_keys) > MAX_MACHINES:
            raise ValueError(
                f"these languages would take over {MAX_MACHINES} machines; divide them into more families"
            )
        if not classifier_keys:
            return cls(dict(languages), {})

        assignments = []
        for classifier_id, (group, *classes) in enumerate(classifier_keys):
            for class_name, sign in zip(classes, (1, -1), strict=True):
                class_langs = (
                    languages[class_name]
                    if group == _FAMILY_CLASSIFIER_KEY
                    else [class_name]
                )
                quota = max(examples_per_class // len(class_langs), 1)
                assignments += [
                    {"lang": lang, "duel": classifier_id, "sign": sign, "quota": quota}
                    for lang in class_langs
                ]
        assignments = literal_table(
            labelled.sparkSession,
            assignments,
            "lang string, duel int, sign int, quota int",
        )
        training_df = _sample_training_examples(
            valid_df, counts, examples_per_class
        ).join(F.broadcast(assignments), "lang")

        def fit_classifier(examples: pa.Table) -> Columns:
            examples = examples.sort_by([("lang", "ascending"), ("draw", "ascending")])
            weights = fit_svm(
                SparseRows.from_columns(examples),
                examples["sign"].to_numpy(),
                2**_FEATURE_BITS,
                cost,
            )
            return {
                "duel": examples["duel"][:1].to_pylist(),
                "weights": [weights.astype(np.float32)],
            }

        partitioned_df = training_df.filter(
            F.col("draw") <= F.col("quota")
        ).repartitionById(len(classifier_keys), "duel")
        fitted = (
            map_groups(
                partitioned_df, "duel", fit_classifier, "duel int, weights array<float>"
            )
            .toArrow()
            .sort_by("duel")
        )
        return cls(
            dict(languages),
            dict(zip(classifier_keys, fitted["weights"].to_numpy(), strict=True)),
        )

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add ``family``, ``lang_pred`` and ``lang_score``, the prediction's lowest pairwise confidence in either stage.

        The result is ``UNDETERMINED`` with score 0 if the text is null or has no letters, or if the model has
        no languages. Ties are broken by the larger mean margin, then by the language code that sorts first.
        Only ``text`` is read, without truncation. Duplicate rows are preserved, existing output columns are
        overwritten, and empty input produces empty output.
        """
        return annotate(
            docs, self._predict, "family string, lang_pred string, lang_score double"
        )

    def _predict(self, batch: pa.RecordBatch) -> Columns:
        family, lang = np.full((2, len(batch)), UNDETERMINED, object)
        score = np.zeros(len(batch))
        if self.languages:
            features = _extract_features(batch["text"])
            has_letters = (
                pc.match_substring_regex(batch["text"], r"\pL")
                .fill_null(False)
                .to_numpy(zero_copy_only=False)
            )
            predictions, family_score = self._contest(
                _FAMILY_CLASSIFIER_KEY, list(self.languages), features
            )
            family[has_letters] = predictions[has_letters]
            for name in set(family[has_letters]):
                predictions, language_score = self._contest(
                    name, self.languages[name], features
                )
                in_family = has_letters & (family == name)
                lang[in_family], score[in_family] = (
                    predictions[in_family],
                    np.minimum(family_score, language_score)[in_family],
                )
        return {"family": family, "lang_pred": lang, "lang_score": score}

    def _contest(
        self, group: str, classes: Sequence[str], features: SparseRows
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the class with the most one-vs-one votes for each row, and its lowest pairwise confidence."""
        margins = np.zeros(
            (len(features.lengths), len(classes), len(classes)), np.float32
        )
        for i, j in combinations(range(len(classes)), 2):
            weights = self.machines[group, classes[i], classes[j]]
            margins[:, i, j] = features.dot(weights) + weights[-1]
        margins = margins - margins.transpose(0, 2, 1)
        best = ((margins > 0).sum(axis=2) + sigmoid(margins.mean(axis=2)) / 2).argmax(
            axis=1
        )
        best_margins = (
            margins[np.arange(len(best)), best] + np.diag([np.inf] * len(classes))[best]
        )
        return np.array(classes, object)[best], sigmoid(
            _CONFIDENCE_SLOPE * best_margins.min(axis=1)
        )


def _sample_training_examples(
    df: DataFrame, distinct_counts: Mapping[str, int], max_per_language: int
) -> DataFrame:
    """Return features for the distinct texts with the smallest hashes in each language, with their rank as ``draw``.

    Prefiltering to about twice the target fraction bounds the number of texts that are shuffled and ranked.
    """
    fractions = [
        {"lang": lang, "share": (2 * max_per_language + 20) / count}
        for lang, count in distinct_counts.items()
    ]
    fractions = F.broadcast(
        literal_table(df.sparkSession, fractions, "lang string, share double")
    )
    scaled_hash = F.xxhash64("text") / 2.0**64 + 0.5
    sampled_df = (
        df.join(fractions, "lang")
        .filter(scaled_hash < F.col("share"))
        .select("lang", "text")
        .distinct()
    )
    sampled_df = sampled_df.withColumn(
        "draw", F.row_number().over(Window.partitionBy("lang").orderBy(scaled_hash))
    )
    features_df = annotate(
        sampled_df.filter(F.col("draw") <= max_per_language),
        lambda batch: _extract_features(batch["text"]).columns(),
        FEATURES_SCHEMA,
    )
    return checkpoint_step(features_df.drop("text"), "language-examples")


def _extract_features(texts: pa.Array) -> SparseRows:
    """Extract hashed n-grams from the lowercased UTF-8 bytes, normalizing each row to unit length."""
    padding = " " * (max(_GRAM_BYTES) - 1)
    data, offsets = strings_to_bytes(
        pc.binary_join_element_wise(padding, pc.utf8_lower(texts.fill_null("")), "")
    )
    # An n-gram that runs past the end of a text reads the leading padding of the next one.
    data = np.append(data, np.frombuffer(padding.encode(), np.uint8))
    byte_windows = np.ndarray(offsets[-1], "<u4", data, strides=1)
    hashes = [
        (byte_windows << 32 - 8 * width | width % 4) * np.uint32(0x9E3779B1)
        for width in _GRAM_BYTES
    ]
    lengths = np.diff(offsets)
    row_indices = np.tile(lengths_to_parent_indices(lengths), len(hashes))
    return SparseRows.counted(
        row_indices, np.concatenate(hashes) >> 32 - _FEATURE_BITS, len(hashes) * lengths
    )
