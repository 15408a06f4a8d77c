"""Tests for license scanning and for template automata against regexes. Copyright holders and works are fictional."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from martwright.llm.licenses import Template, load_templates, scan_licenses
from tests.llm.texts import EDGE_CASE_TEXTS, make_random_text

BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met: (a) Redistributions of source code must retain the above copyright notice, this list
of conditions and the following disclaimer. * Redistributions in binary form must reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution. {third} This software is provided by Example Works Ltd. and friends ``as is'' and any express or implied
warranties, including, but not limited to, the implied warranties of merchantability and fitness for a particular
purpose are disclaimed."""
THIRD_CLAUSE = """3. Neither the name of Example Works nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission."""

# Template markup fragments, each paired with an equivalent regex over one-letter words.
TEMPLATE_FRAGMENTS = st.recursive(
    st.sampled_from(
        [
            ("a ", "a"),
            ("b, A ", "ba"),
            ('<<var;name="x";match=".{0,10}">>', ".{0,2}"),
            ('<<var;name="x";match=".{1,15}">>', ".{1,3}"),
            ('<<var;name="x";match="a b|b|">>', "(ab|b|)"),
            ('<<var;name="x";match=".+">>', ".+"),
            ('<<var;name="x";original="a a a";match=".{1,5}">>', "(aaa|.)"),
            ('<<var;name="x";original="b a";match="b( a)?">>', "ba"),
        ]
    ),
    lambda inner: st.lists(inner, min_size=1, max_size=3).map(
        lambda fragments: (
            f"<<beginOptional>>{joined(fragments, 0)}<<endOptional>>",
            f"({joined(fragments, 1)})?",
        )
    ),
    max_leaves=4,
)


def joined(fragments: list[tuple[str, str]], index: int) -> str:
    return "".join(fragment[index] for fragment in fragments)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(TEMPLATE_FRAGMENTS, max_size=2),
    st.lists(TEMPLATE_FRAGMENTS, max_size=3),
    st.text("abc", max_size=12),
)
def test_automaton_matches_equivalent_regex(prefix, suffix, letters):
    fragments = [*prefix, ("c ", "c"), *suffix]
    matches = Template("t", joined(fragments, 0)).matches(
        [letter.encode() for letter in letters]
    )
    spans = [(start, end) for end in range(len(letters) + 1) for start in range(end)]
    expected = [
        range(start, end)
        for start, end in spans
        if re.fullmatch(joined(fragments, 1), letters[start:end])
    ]
    assert {
        position for first, last in matches for position in range(first, last + 1)
    } == set().union(*expected)


def test_mandatory_wording_must_match_exactly(documents):
    cases = [
        (BSD.format(third=""), ["bsd-2-clause"]),
        (
            BSD.format(third=THIRD_CLAUSE).upper().replace("\n", "\n// "),
            ["bsd-3-clause"],
        ),
        (BSD.format(third="4. Not for military use."), []),
        (BSD.format(third="").replace("are permitted", "are not permitted"), []),
        (
            f"{make_random_text(50_000, seed=1)} Released under the terms of the MIT licence.",
            ["mit"],
        ),
        ("# SPDX-License-Identifier: Apache-2.0", ["apache-2.0"]),
        ("Licensed under CC BY-NC-SA 4.0", ["cc-by-nc-sa-4.0"]),
        ("She was released under the supervision of MIT, license in hand.", []),
        *[
            (text, [])
            for text in ("Released under the", "MIT License", *EDGE_CASE_TEXTS)
        ],
    ]
    scanned = scan_licenses(
        documents([text for text, _ in cases]).sort("doc_id").coalesce(1)
    ).collect()
    assert [[span.label for span in row.licenses] for row in scanned] == [
        labels for _, labels in cases
    ]


def test_loads_templates_from_directory(documents, tmp_path):
    with pytest.raises(ValueError, match="no license templates"):
        load_templates(str(tmp_path))
    # Fictional license, used only in this test.
    (tmp_path / "Teapot-1.0.template.txt").write_text(
        'Brewed by <<var;name="holder";original="<name of brewer>";match=".+">> for all to drink, with no '
        '<<var;name="express";original="express";match="express(ed)?">> warranty.'
    )
    notice = "Brewed by Example Works Ltd. for all to drink, with no express warranty"
    docs = documents(
        [
            notice,
            notice.replace("express", "implied"),
            notice.replace("Ltd.", make_random_text(100, seed=1)),
        ]
    )
    scanned = (
        scan_licenses(docs, load_templates(str(tmp_path))).sort("doc_id").collect()
    )
    assert [[span.label for span in row.licenses] for row in scanned] == [
        ["teapot-1.0"],
        [],
        [],
    ]


def test_spans_and_scores_with_duplicate_rows_and_column_collisions(documents):
    notice = "Über: Licensed under CC BY 4.0!"
    mention = "© Nobody. ALL rights - reserved; cc by cc by"
    docs = documents([(1, notice), (2, mention), (None, "accc by"), (None, "accc by")])
    unmatched, duplicate, licensed, reserved = (
        scan_licenses(docs.withColumn("licenses", F.lit(1))).sort("doc_id").collect()
    )
    assert [notice[span.start : span.end] for span in licensed.licenses] == [
        "Licensed under CC BY 4.0"
    ]
    assert {span.first_word: span.label for span in reserved.mentions} == {
        2: "reserved",
        5: "cc-by",
        7: "cc-by",
    }
    assert [
        row.license_score for row in (unmatched, duplicate, licensed, reserved)
    ] == [0, 0, 1, 0.5]
    assert scan_licenses(documents([])).collect() == []


@pytest.mark.parametrize(
    "markup",
    [
        "a <<beginOptional>> b",
        "a <<endOptional>>",
        "<<beginOptional>>a<<endOptional>>",
        'a <<var;match="(b)+">>',
    ],
)
def test_rejects_invalid_markup(markup):
    with pytest.raises(ValueError, match="template of t"):
        Template("t", markup)
