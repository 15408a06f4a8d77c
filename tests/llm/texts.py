"""Synthetic documents for testing the corpus operators."""

import random
import re

# Edge cases: null and empty text, separators only, non-ASCII whitespace and multi-byte characters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "no\u00a0break\u2003em\x1cfile\x85next\x00null",
    "İSTANBUL ÄÖÜ Straße ǅ \U0001f600\U0001f600 日本語のテキスト",
    "... --- !!! 123",
]
PLAIN_WORDS = (
    "harbour boat water keeper winter storm garden family kitchen school library history music theatre council "
    "station market village river mountain letter window morning evening summer journey teacher doctor bridge forest "
    "painter story winding quiet yellow early simple common modern gentle carry build follow listen remember travel"
).split()
SPAM_WORDS = ["casino", "jackpot", "pills", "warez", "clickbait", "payday"]


def make_labelled_urls(count: int, seed: int) -> list[tuple[str, bool]]:
    """Generate URLs under a reserved domain. Every third has a spam word in its host or path and is labelled blocked."""
    rng, urls = random.Random(seed), []
    for i in range(count):
        words = rng.choices(PLAIN_WORDS, k=3)
        if i % 3 == 0:
            words[rng.randrange(3)] = rng.choice(SPAM_WORDS)
        urls.append(
            (
                "https://{}-{}.example.org/{}/{}".format(*words, rng.randrange(999)),
                i % 3 == 0,
            )
        )
    return urls


def make_random_text(num_words: int, seed: int, vocabulary: int = 5_000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    """Return the text with random word substitutions, deletions and insertions."""
    words = text.split()
    for _ in range(num_edits):
        position, (num_deleted, num_inserted) = rng.randint(0, len(words)), rng.choice(
            [(1, 1), (1, 0), (0, 1)]
        )
        words[position : position + num_deleted] = [
            f"x{rng.randrange(10**6)}"
        ] * num_inserted
    return " ".join(words)


def blank_separated(text: str | None, lower: bool = False) -> list[str]:
    data = (text or "").encode()
    return [word.decode() for word in (data.lower() if lower else data).split()]


def alphanumeric(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def word_ngrams(words: list[str], width: int) -> list[tuple[str, ...]]:
    return [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]
