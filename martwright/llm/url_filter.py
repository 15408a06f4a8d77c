"""Allow or block pages by URL using only Spark SQL functions.

Explicit rules take precedence. URLs that match no rule are classified by a logistic regression over hashed
character n-grams of the host and path (Baykan et al., "Purely URL-based topic classification", 2009). The
model is trained with Spark ML on a small labelled table, and its weights are embedded as a fixed-length
array literal, so scoring requires no join or shuffle.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from math import log

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.llm.frames import array_literal

ALLOW, BLOCK = "allow", "block"
NGRAM_LENGTHS = (4, 5)
NUM_FEATURES = 2**16
PENALTY = 2e-4
BLOCK_THRESHOLD = 0.5


@dataclass(frozen=True)
class UrlModel:
    weights: Sequence[float]
    intercept: float

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        num_features: int = NUM_FEATURES,
        reg_param: float = PENALTY,
    ) -> "UrlModel":
        """Train on ``url`` and the boolean label ``blocked``, ignoring rows where either is null.

        If either class is missing, return a constant model that predicts the smoothed block rate.
        """
        examples = examples.select(
            "url", F.col("blocked").cast("double").alias("label")
        ).dropna()
        label_counts = dict(examples.groupBy("label").count().collect())
        if len(label_counts) < 2:
            return cls(
                [0.0],
                log((label_counts.get(1.0, 0) + 1) / (label_counts.get(0.0, 0) + 2)),
            )
        ngrams = _with_host_and_path(examples).select(
            "label", _url_ngram_hashes().alias("grams")
        )
        vectors = HashingTF(
            inputCol="grams",
            outputCol="features",
            numFeatures=num_features,
            binary=True,
        ).transform(ngrams)
        estimator = LogisticRegression(
            regParam=reg_param, elasticNetParam=0.8, standardization=False, maxIter=50
        )
        model = estimator.fit(vectors)
        return cls(model.coefficients.toArray().round(6).tolist(), model.intercept)

    def score(self, pages: DataFrame) -> DataFrame:
        """Add ``host``, ``path`` and a ``block_score`` between 0 and 1."""
        weights = array_literal(self.weights, "array<double>")
        # Reproduce the feature index that HashingTF assigns to an integer term.
        indices = F.transform(
            _url_ngram_hashes(),
            lambda ngram: F.pmod(F.hash(ngram), F.lit(len(self.weights))),
        )
        margin = F.aggregate(
            F.array_distinct(indices),
            F.lit(self.intercept),
            lambda acc, index: acc + weights[index],
        )
        return _with_host_and_path(pages).withColumn(
            "block_score", 1 / (1 + F.exp(-margin))
        )


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Mapping[str, str],
    block_threshold: float = BLOCK_THRESHOLD,
) -> DataFrame:
    """Add ``host``, ``path``, ``block_score``, the matching ``rule`` (if any) and the ``verdict``.

    The host follows the first ``://`` in ``url``, with A-Z lowercased; the path ends before ``?`` or ``#``.
    Both are empty if the URL is null or has no ``://``, and the model scores such URLs as usual.

    ``rules`` maps ``host/path`` to a verdict, e.g. ``{"example.org/ads/": "block"}``. A rule matches its
    host and all subdomains by path prefix. The longest matching rule applies, with ties broken by the
    longer host. Every URL is checked against every rule, so limit the rules to a few thousand.

    ``block_threshold`` is inclusive. The verdict depends only on the untruncated URL, and duplicate rows are
    kept and get the same verdict. Existing output columns are overwritten. Empty input gives empty output.
    """
    entries = []
    for rule, verdict in rules.items():
        host, slash, path = rule.partition("/")
        if not host or verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"a rule needs a host and the verdict {ALLOW} or {BLOCK}: {rule!r}, {verdict!r}"
            )
        entries.append(
            {
                "rule": rule,
                "verdict": verdict,
                "domain": f".{host.lower()}",
                "prefix": slash + path,
            }
        )
    entries.sort(key=lambda entry: (-len(entry["rule"]), -len(entry["domain"])))
    sorted_rules = array_literal(
        entries,
        "array<struct<rule: string, verdict: string, domain: string, prefix: string>>",
    )

    def matches_url(entry: Column) -> Column:
        return F.concat(F.lit("."), "host").endswith(entry.domain) & F.col(
            "path"
        ).startswith(entry.prefix)

    best_match = F.get(F.filter(sorted_rules, matches_url), 0)
    prediction = F.when(F.col("block_score") >= block_threshold, BLOCK).otherwise(ALLOW)
    return model.score(pages).withColumns(
        {"rule": best_match.rule, "verdict": F.coalesce(best_match.verdict, prediction)}
    )


def _with_host_and_path(pages: DataFrame) -> DataFrame:
    host, path = (
        F.regexp_extract(F.coalesce("url", F.lit("")), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    lowercase_host = F.translate(
        host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    )
    return pages.withColumns({"host": lowercase_host, "path": path})


def _url_ngram_hashes() -> Column:
    """Hash host and path n-grams separately, normalizing punctuation to spaces and digits to 0."""

    def hash_url_part(part: str) -> Column:
        def hash_ngrams(text: Column, length: int) -> Column:
            starts = F.sequence(
                F.lit(1), F.greatest(F.length(text) - length + 1, F.lit(1))
            )
            return F.transform(
                starts,
                lambda start: F.hash(F.lit(part), F.substring(text, start, length)),
            )

        normalized = F.regexp_replace(
            F.translate(F.lower(part), "123456789", "000000000"), r"[\p{Punct}\s]+", " "
        )
        # Binary can be sliced without scanning from the start; the one-element array ensures it is evaluated once.
        wrapped = F.array(
            F.concat(F.lit(" "), F.trim(normalized), F.lit(" ")).cast("binary")
        )
        return F.flatten(
            F.transform(
                wrapped,
                lambda text: F.concat(*(hash_ngrams(text, n) for n in NGRAM_LENGTHS)),
            )
        )

    return F.concat(hash_url_part("host"), hash_url_part("path"))
