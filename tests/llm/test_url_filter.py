"""Tests for URL parsing, rule matching and model-based classification. All URLs are synthetic."""

import re

import pytest
from pyspark.sql import functions as F

from martwright.llm.url_filter import UrlModel, classify_urls
from martwright.operators.sizing import local_table
from tests.comparison import assert_same_rows, get_physical_plan
from tests.llm.texts import make_labelled_urls

RULES = {
    "net/": "block",
    "example.net/en/": "allow",
    "example.com/de/": "block",
    "org/fr/": "allow",
}
EXAMPLE_SCHEMA = "url string, blocked boolean"


@pytest.fixture(scope="module")
def model(spark) -> UrlModel:
    return UrlModel.fit(
        local_table(spark, make_labelled_urls(900, seed=1), EXAMPLE_SCHEMA)
    )


def test_parses_host_and_path_and_matches_longest_rule(frame, model):
    expected = [
        (
            "HTTP://WWW.Example.NET/en/A?x=/de/#y",
            "www.example.net",
            "/en/A",
            "example.net/en/",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/"),
        ("http://myexample.net/en/", "myexample.net", "/en/", "net/"),
        ("http://example.net", "example.net", "", None),
        ("http://example.net?to=http://example.com/de/", "example.net", "", None),
        ("http://example.net:80/en/", "example.net:80", "/en/", None),
        ("x://net/\na#b", "net", "/\na", "net/"),
        ("://ÄB.example.com/de/", "Äb.example.com", "/de/", "example.com/de/"),
        ("http://planet/", "planet", "/", None),
        ("example.net/en/", "", "", None),
        (
            f"http://a.org/fr/{'é' * 100_000}",
            "a.org",
            f"/fr/{'é' * 100_000}",
            "org/fr/",
        ),
        *[("", "", "", None), (None, "", "", None), (None, "", "", None)],
    ]
    pages = frame(
        [(row[0], "mine", "mine") for row in expected],
        "url string, host string, present string",
    )
    results = classify_urls(pages, model, RULES).collect()
    assert_same_rows(
        [(row.url, row.host, row.path, row.rule) for row in results], expected
    )
    assert all(
        row.verdict == RULES.get(row.rule, "allow") and row.present == "mine"
        for row in results
    )


def test_falls_back_to_model_only_when_no_rule_matches(frame, model):
    pages = frame(
        [(f"https://grand-casino.example.org/{lang}/1",) for lang in ("en", "fr")],
        "url string",
    )
    assert [
        row.verdict for row in classify_urls(pages, model, RULES).sort("url").collect()
    ] == ["block", "allow"]


def test_longer_host_breaks_tie_between_equal_length_rules(frame, model):
    pages = frame([("http://a.example/ab",)], "url string")
    assert (
        classify_urls(pages, model, {"example/ab": "allow", "a.example/": "block"})
        .first()
        .rule
        == "a.example/"
    )


def test_classifies_held_out_urls_without_python_udfs(spark, model):
    classified_df = classify_urls(
        local_table(spark, make_labelled_urls(300, seed=2), EXAMPLE_SCHEMA), model, {}
    )
    assert (
        classified_df.agg(
            F.avg(((F.col("verdict") == "block") == F.col("blocked")).cast("int"))
        ).first()[0]
        > 0.9
    )
    assert not re.search("Python|Arrow|Exchange|Join", get_physical_plan(classified_df))


def test_handles_empty_input_and_rejects_invalid_rule(frame):
    model = UrlModel.fit(
        frame(
            [(None, True), ("http://a.example/", None)], "url string, blocked boolean"
        )
    )
    assert (
        classify_urls(frame([("http://a.example/",)], "url string"), model, RULES)
        .first()
        .verdict
        == "allow"
    )
    assert classify_urls(frame([], "url string"), model, RULES).collect() == []
    with pytest.raises(ValueError, match="verdict"):
        classify_urls(frame([], "url string"), model, {"a.example/": "maybe"})
