"""Template-based detection of license texts and notices.

A template is license text with markup from the SPDX matching guidelines.
``<<beginOptional>>...<<endOptional>>`` marks an optional region, which can be nested, and
``<<var;name="holder";match=".{0,80}">>`` marks a replaceable one. Its ``match`` can be a bounded length in
characters, an unbounded wildcard (``.+``) or literal alternatives (``licensed|released``). A region's
``original`` text always matches, and is the only match for any other pattern. Each template is compiled into
a word-level nondeterministic finite automaton (NFA), which accepts a passage only if all mandatory words
appear exactly and in order. Matching ignores ASCII case, ASCII punctuation and whitespace.

Each NFA runs only around occurrences of its rarest mandatory word, so texts without a notice cost little
more than tokenization. No shuffle is required.
"""

import re
import tomllib
from collections.abc import Iterable, Iterator, Mapping, Sequence
from importlib.resources import files
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.llm.arrays import run_starts_and_lengths
from martwright.llm.frames import Columns, annotate
from martwright.llm.words import ALPHANUMERIC, Words

# Phrases that suggest license terms wherever they appear, mapped to their labels.
MENTIONS = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
MENTION_SCORE = 0.5
# Unbounded wildcards stand for a name or title. Cap their length so they cannot match whole added clauses.
BOUNDED_WILDCARDS = {".+": ".{1,200}", ".*": ".{0,200}"}

_LABELLED_SPANS_TYPE = "array<struct<first_word: bigint, n_words: bigint, start: bigint, end: bigint, label: string>>"
_ANY_WORD = None


class Template:
    """A license template compiled to an NFA with start state 0. Raises ``ValueError`` for markup it cannot compile."""

    def __init__(self, label: str, markup: str):
        self.label = label
        self._moves: list[dict[bytes | None, list[int]]] = [{}]
        self._skips: list[list[int]] = [[]]
        self.mandatory: list[bytes] = []
        state, optional_starts = 0, []
        for position, fragment in enumerate(
            re.split("<<(.*?)>>", markup, flags=re.DOTALL)
        ):
            if position % 2 == 0:
                state = self._add_words(state, _words(fragment))
                self.mandatory += [] if optional_starts else _words(fragment)
            elif fragment.startswith("beginOptional"):
                optional_starts.append(state)
            elif fragment == "endOptional" and optional_starts:
                state = self._add_meeting([optional_starts.pop(), state])
            elif var_match := re.fullmatch(
                'var;.*match="(.*)"', fragment, flags=re.DOTALL
            ):
                original = re.findall(
                    r'original="(.*)";\s*match=', fragment, flags=re.DOTALL
                )
                state = self._add_replaceable(state, var_match[1], original)
            else:
                raise ValueError(
                    f"unexpected <<{fragment}>> in the template of {label}"
                )
        if optional_starts or not self.mandatory:
            raise ValueError(
                f"the template of {label} leaves an optional region open or has no mandatory wording"
            )
        self._opening, self._final, self.max_words = (
            list(self._closure({0: 0})),
            state,
            len(self._moves),
        )

    def matches(self, words: Sequence[bytes]) -> list[tuple[int, int]]:
        """Return the first and last word index of each match, merging overlapping matches."""
        spans, start_by_state = [], {}
        for position, word in enumerate(words):
            next_states = {}
            for state, first in (
                dict.fromkeys(self._opening, position) | start_by_state
            ).items():
                for target in (
                    *self._moves[state].get(word, ()),
                    *self._moves[state].get(_ANY_WORD, ()),
                ):
                    next_states[target] = first
            start_by_state = self._closure(next_states)
            if (first := start_by_state.get(self._final)) is not None:
                while spans and spans[-1][1] >= first:
                    first = min(first, spans.pop()[0])
                spans.append((first, position))
        return spans

    def _closure(self, start_by_state: dict[int, int]) -> dict[int, int]:
        """Compute the epsilon closure in place, keeping the earliest start position for each state."""
        pending = list(start_by_state)
        while pending:
            state = pending.pop()
            for target in self._skips[state]:
                if (
                    target not in start_by_state
                    or start_by_state[state] < start_by_state[target]
                ):
                    start_by_state[target] = start_by_state[state]
                    pending.append(target)
        return start_by_state

    def _add_meeting(self, sources: Iterable[int]) -> int:
        self._moves.append({})
        self._skips.append([])
        for source in sources:
            self._skips[source].append(len(self._moves) - 1)
        return len(self._moves) - 1

    def _add_words(self, state: int, words: Iterable[bytes | None]) -> int:
        for word in words:
            target = self._add_meeting([])
            self._moves[state].setdefault(word, []).append(target)
            state = target
        return state

    def _add_replaceable(
        self, state: int, pattern: str, alternatives: Sequence[str]
    ) -> int:
        """Add a replaceable region and return its end state.

        A length pattern allows one word per five characters, and matches zero words only if its minimum is 0.
        """
        end_states = []
        if bounds := re.fullmatch(
            r"\.\{(\d+),(\d+)\}", BOUNDED_WILDCARDS.get(pattern, pattern)
        ):
            chain = [state]
            for _ in range(max(int(bounds[2]) // 5, 1)):
                chain.append(self._add_words(chain[-1], [_ANY_WORD]))
            end_states = chain[int(bounds[1]) > 0 :]
        elif not re.search(r"[*+?()\[\]{}\\]", pattern):
            alternatives = [*alternatives, *pattern.split("|")]
        elif not alternatives:
            raise ValueError(
                f"in the template of {self.label}, {pattern!r} is neither a length nor plain alternatives"
            )
        return self._add_meeting(
            end_states + [self._add_words(state, _words(text)) for text in alternatives]
        )


def standard_templates() -> list[Template]:
    """Load the bundled templates for common licenses and notices, labelled with lowercase SPDX identifiers."""
    catalogue = tomllib.loads(
        files(__package__)
        .joinpath("license_templates.toml")
        .read_text(encoding="utf-8")
    )
    templates = [Template(label, text) for label, text in catalogue["texts"].items()]
    for label, name in catalogue["names"].items():
        for notice in catalogue["notices"]:
            templates.append(
                Template(label, notice.replace("NAME", name).replace("ID", label))
            )
    return templates


def load_templates(directory: str) -> list[Template]:
    """Load ``<identifier>.template.txt`` files, named as in the SPDX license list, from a local directory."""
    paths = sorted(Path(directory).glob("*.template.txt"))
    if not paths:
        raise ValueError(f"{directory} holds no license templates")
    return [
        Template(
            path.name.removesuffix(".template.txt").lower(), path.read_text("utf-8")
        )
        for path in paths
    ]


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] | None = None,
    mentions: Mapping[str, str] = MENTIONS,
) -> DataFrame:
    """Add ``n_words``, ``license_score``, and labelled spans for ``mentions`` and matched ``licenses``.

    The score is 1 if a template matches, ``MENTION_SCORE`` if there are only mentions, and 0 otherwise,
    including for null or empty text. Spans are sorted by start, end and label, and a passage that matches
    several templates is listed once for each. Every row is scanned independently and in full, including
    duplicates and rows with a null ID. Existing output columns are overwritten, and empty input produces
    empty output.
    """
    templates = standard_templates() if templates is None else templates
    phrases = [(_words(phrase), label) for phrase, label in mentions.items()]
    search_terms = {word for phrase, _ in phrases for word in phrase}.union(
        *(template.mandatory for template in templates)
    )

    def scan_batch(batch: pa.RecordBatch) -> Columns:
        words = Words(batch["text"], ALPHANUMERIC, lower=True)
        matcher = _PhraseMatcher(words, sorted(search_terms))
        mention_spans = [
            (start, start + len(phrase) - 1, label)
            for phrase, label in phrases
            for start in matcher.phrase(phrase)
        ]
        license_spans = [
            span
            for template in templates
            for span in _match_template(
                template, words, matcher.rarest(template.mandatory)[1]
            )
        ]
        return {
            "n_words": words.counts,
            "mentions": _to_labelled_spans(words, mention_spans),
            "licenses": _to_labelled_spans(words, license_spans),
        }

    scanned = annotate(
        docs,
        scan_batch,
        f"n_words bigint, mentions {_LABELLED_SPANS_TYPE}, licenses {_LABELLED_SPANS_TYPE}",
    )
    score = (
        F.when(F.size("licenses") > 0, 1.0)
        .when(F.size("mentions") > 0, MENTION_SCORE)
        .otherwise(0.0)
    )
    return scanned.withColumn("license_score", score)


class _PhraseMatcher:
    """Finds occurrences of ``search_terms``, and phrases made of them, in a batch."""

    def __init__(self, words: Words, search_terms: Sequence[bytes]):
        unknown_id = len(words.vocabulary)
        ids = (
            pc.index_in(pa.array(search_terms, words.vocabulary.type), words.vocabulary)
            .fill_null(unknown_id)
            .to_pylist()
        )
        self._words = words
        self._ids = dict(zip(search_terms, ids, strict=True))
        self._frequency = np.bincount(words.ids, minlength=unknown_id + 1)

    def rarest(self, terms: Sequence[bytes]) -> tuple[int, np.ndarray]:
        """Return the index in ``terms`` of the least frequent term, and its positions in the batch."""
        ids = [self._ids[word] for word in terms]
        rarest_idx = self._frequency[ids].argmin()
        return rarest_idx, np.flatnonzero(self._words.ids == ids[rarest_idx])

    def phrase(self, phrase: Sequence[bytes]) -> np.ndarray:
        """Return the starting word index of each occurrence of ``phrase``."""
        words, (rarest_idx, positions) = self._words, self.rarest(phrase)
        starts = (
            positions[
                (positions >= rarest_idx)
                & (positions - rarest_idx + len(phrase) <= len(words))
            ]
            - rarest_idx
        )
        for offset, word in enumerate(phrase):
            starts = starts[words.ids[starts + offset] == self._ids[word]]
        return starts[words.text_of[starts] == words.text_of[starts + len(phrase) - 1]]


def _match_template(
    template: Template, words: Words, anchors: np.ndarray
) -> Iterator[tuple[int, int, str]]:
    """Run the NFA once over each merged window of text within ``template.max_words`` of the ``anchors``."""
    text_idx = words.text_of[anchors]
    window_starts = np.maximum(anchors - template.max_words, words.offsets[text_idx])
    window_ends = np.minimum(anchors + template.max_words, words.offsets[text_idx + 1])
    for run_start, run_length in zip(
        *run_starts_and_lengths(window_starts >= np.append(0, window_ends)[:-1]),
        strict=True,
    ):
        start = window_starts[run_start]
        end = window_ends[run_start + run_length - 1]
        for first, last in template.matches(
            words.vocabulary.take(words.ids[start:end]).to_pylist()
        ):
            yield start + first, start + last, template.label


def _to_labelled_spans(
    words: Words, matches: list[tuple[int, int, str]]
) -> pa.ListArray:
    first, last, labels = (
        zip(*sorted(matches), strict=True) if matches else ((), (), ())
    )
    return words.spans(
        np.array(first, np.int64),
        np.array(last, np.int64),
        label=pa.array(labels, pa.string()),
    )


def _words(text: str) -> list[bytes]:
    return bytes(
        byte if ALPHANUMERIC[byte] else 32 for byte in text.encode().lower()
    ).split()
