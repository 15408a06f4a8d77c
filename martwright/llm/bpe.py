"""Byte-level BPE encoding and decoding with a pretrained vocabulary.

Texts are pre-tokenized into words and deduplicated per batch to avoid repeating merges. A short word is
stored as a row of token ids and a contiguous row of merge ranks for adjacent pairs: find the lowest rank,
merge that pair, update the two neighbouring ranks, and repeat. Words with the same token count are stacked
into a matrix so each step is vectorized. This is quadratic in word length, so the rare long words use a
heap-based implementation that produces the same merges.
"""

import heapq
import json
import os
import re
from collections.abc import Mapping, Sequence
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from tokenizers.pre_tokenizers import ByteLevel

from martwright.llm.arrays import (
    bytes_to_strings,
    make_list_array,
    lengths_to_offsets,
    concat_ranges,
    strings_to_bytes,
)
from martwright.llm.frames import Columns, annotate

BYTE_BPE_FILE = "byte_bpe_50k.json"
SHORT_WORD_BYTES = 48

# Split pattern of the byte-level pre-tokenizer. Merges never cross word boundaries.
WORD_PATTERN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Characters added to Unicode so recently that regex libraries disagree on whether they are letters.
_UNASSIGNED_CHAR_PATTERN = r"[^\pL\pM\pN\pP\pS\pZ\p{Cc}\p{Cf}\p{Co}]"
_SINGLE_WORD_PATTERN = r"^ ?\pL+$"
_NEVER_MATCH_PATTERN = r"[^\s\S]"
_NO_RANK = np.iinfo(np.int32).max

# Merge ranks are looked up by Fibonacci hashing, in a table small enough to fit in the CPU cache.
_SLOT_BITS = 19
_SLOT_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def vocabulary_path(file_name: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``folder`` (default: ``TOKENIZER_DIR``). Only the driver needs the file."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(
            f"name the folder that holds {file_name}, or set TOKENIZER_DIR"
        )
    return Path(folder, file_name)


class ByteBpe:
    """Byte-level BPE tokenizer built from an id-to-bytes mapping, ranked merges and added tokens that are never split."""

    def __init__(
        self,
        tokens: Mapping[int, bytes],
        merges: Sequence[tuple[bytes, bytes]],
        added_tokens: Mapping[str, int],
    ):
        token_to_id = {token: token_id for token_id, token in tokens.items()}
        id_to_token = {
            **tokens,
            **{token_id: token.encode() for token, token_id in added_tokens.items()},
        }
        self._no_token = max(id_to_token) + 1
        self._tokens = pa.array(
            [id_to_token.get(token_id, b"") for token_id in range(self._no_token + 1)],
            pa.large_binary(),
        )
        self._byte_ids = np.array(
            [token_to_id[bytes([byte])] for byte in range(256)], np.int32
        )
        self._merged = np.array(
            [token_to_id[left + right] for left, right in merges], np.int32
        )
        pairs = np.array(
            [token_to_id[left] << 32 | token_to_id[right] for left, right in merges]
            + [np.iinfo(np.int64).max]
        )
        self._pair_ranks = np.argsort(pairs).astype(np.int32)
        self._pairs = pairs[self._pair_ranks]
        self._added = dict(added_tokens)
        added_token_regex = "|".join(
            map(re.escape, sorted(added_tokens, key=len, reverse=True))
        )
        self._added_pattern = re.compile(
            f"({added_token_regex or _NEVER_MATCH_PATTERN})"
        )

    @classmethod
    def from_file(cls, path: str | Path) -> "ByteBpe":
        """Load a ``tokenizer.json``, ignoring truncation and padding. Only plain byte-level BPE models are accepted."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        pre_tokenizer = config.get("pre_tokenizer") or {}
        unsupported_options = (
            "dropout",
            "continuing_subword_prefix",
            "end_of_word_suffix",
            "ignore_merges",
        )
        if (
            (
                model["type"],
                pre_tokenizer.get("type"),
                pre_tokenizer.get("use_regex", True),
            )
            != ("BPE", "ByteLevel", True)
            or pre_tokenizer.get("add_prefix_space")
            or config.get("normalizer")
            or any(model.get(option) for option in unsupported_options)
            or any(
                token["lstrip"] or token["rstrip"] or token["single_word"]
                for token in config["added_tokens"]
            )
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")
        # The file stores printable Latin-1 bytes as is and maps the rest to code points starting at 256.
        unprintable = [
            byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
        ]
        code_point_to_byte = dict(enumerate(unprintable, 256))

        def token_to_bytes(token: str) -> bytes:
            return token.translate(code_point_to_byte).encode("latin-1")

        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        merges = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        return cls(
            {
                token_id: token_to_bytes(token)
                for token, token_id in model["vocab"].items()
            },
            [(token_to_bytes(left), token_to_bytes(right)) for left, right in merges],
            added_tokens,
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids. Only distinct phrases that may contain multiple words are pre-tokenized."""
        phrases, text_offsets = self._phrases(texts.fill_null(""))
        dict_encoded = phrases.dictionary_encode()
        phrases = dict_encoded.dictionary.view(pa.large_string())
        is_single_word = _regex_mask(phrases, _SINGLE_WORD_PATTERN) & ~_regex_mask(
            phrases, self._added_pattern.pattern
        )
        encoded = [
            self.encode_words(phrases.filter(is_single_word)),
            self._encode_phrases(phrases.filter(~is_single_word)),
        ]
        encoded_idx = (
            np.where(
                is_single_word,
                is_single_word.cumsum(),
                is_single_word.sum() + (~is_single_word).cumsum(),
            )
            - 1
        )
        tokens = pa.concat_arrays(encoded).take(
            encoded_idx[dict_encoded.indices.to_numpy()]
        )
        return make_list_array(tokens.values, tokens.offsets.to_numpy()[text_offsets])

    def encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode each word as token ids."""
        data, offsets = strings_to_bytes(words)
        token_ids = self._byte_ids[data]
        starts = offsets[:-1]
        counts = np.diff(offsets)
        for token, token_id in self._added.items():
            matches = pc.indices_nonzero(
                pc.equal(words, pa.scalar(token).cast(words.type))
            ).to_numpy()
            token_ids[starts[matches]], counts[matches] = token_id, 1
        self._merge_short(token_ids, starts, counts)
        for word_idx in np.flatnonzero(counts > SHORT_WORD_BYTES):
            merged = self._merge_long(
                token_ids[offsets[word_idx] : offsets[word_idx + 1]]
            )
            (
                token_ids[starts[word_idx] : starts[word_idx] + len(merged)],
                counts[word_idx],
            ) = merged, len(merged)
        return make_list_array(
            token_ids[concat_ranges(starts, counts)], lengths_to_offsets(counts)
        )

    def decode(self, ids: pa.ListArray) -> list[str]:
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        data, offsets = strings_to_bytes(
            self._tokens.take(
                np.where(
                    flat_ids < 0, self._no_token, flat_ids.clip(max=self._no_token)
                )
            )
        )
        texts = bytes_to_strings(
            data,
            offsets[
                lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
            ],
        )
        return [text.decode(errors="replace") for text in texts.to_pylist()]

    def _phrases(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into phrases and return them with the offset of each text's first phrase.

        Splits only at spaces not preceded by whitespace, which always start a word. Texts containing an
        added token are not split, because the token itself may contain a space.
        """
        data, offsets = strings_to_bytes(texts)
        spaces = np.flatnonzero(data == ord(" "))
        prev1, prev2, prev3 = (
            data.take(spaces - lag, mode="clip") for lag in (1, 2, 3)
        )
        # In UTF-8, non-ASCII whitespace is either two bytes starting with C2 or three starting with E1 to E3.
        follows_word = (
            (prev1 > ord(" ")) & (prev2 != 0xC2) & ((prev3 < 0xE1) | (prev3 > 0xE3))
        )
        has_added_token = _regex_mask(texts, self._added_pattern.pattern).repeat(
            np.diff(spaces.searchsorted(offsets))
        )
        splits = spaces[follows_word & ~has_added_token]
        splits_before = splits.searchsorted(offsets)
        return bytes_to_strings(
            data, np.insert(splits, splits_before, offsets)
        ), splits_before + np.arange(len(offsets))

    def _encode_phrases(self, phrases: pa.Array) -> pa.ListArray:
        words, word_offsets = [], [0]
        for phrase, has_unassigned in zip(
            phrases.to_pylist(),
            _regex_mask(phrases, _UNASSIGNED_CHAR_PATTERN).tolist(),
            strict=True,
        ):
            for i, segment in enumerate(self._added_pattern.split(phrase)):
                words += [segment] if i % 2 else _words(segment, has_unassigned)
            word_offsets.append(len(words))
        dict_encoded = pa.array(words, pa.large_string()).dictionary_encode()
        tokens = self.encode_words(dict_encoded.dictionary).take(dict_encoded.indices)
        return make_list_array(tokens.values, tokens.offsets.to_numpy()[word_offsets])

    @cached_property
    def _pair_in_slot(self) -> np.ndarray:
        """Hash table mapping each slot to its candidate index in ``_pairs``, or -1 on a collision."""
        slots = _hash_slots(self._pairs)
        pair_idx = np.zeros(2**_SLOT_BITS, np.int32)
        pair_idx[slots] = np.arange(len(slots))
        pair_idx[np.bincount(slots, minlength=len(pair_idx)) > 1] = -1
        return pair_idx

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) << 32 | right
        pair_idx = self._pair_in_slot.take(_hash_slots(pairs))
        has_collision = pair_idx < 0
        pair_idx[has_collision] = self._pairs.searchsorted(pairs[has_collision])
        return np.where(
            self._pairs.take(pair_idx) == pairs,
            self._pair_ranks.take(pair_idx),
            _NO_RANK,
        )

    def _merge_short(
        self, token_ids: np.ndarray, starts: np.ndarray, counts: np.ndarray
    ) -> None:
        """Apply BPE merges to short words, updating ``token_ids`` and ``counts`` in place.

        After each merge, a word moves to the next matrix, which is one column narrower. Each row ends with
        a sentinel that never merges and also acts as the first token's left neighbour, at index -1.
        """
        max_width = min(counts.max(initial=0), SHORT_WORD_BYTES)
        word_idx, symbols, ranks = np.zeros(0, np.int64), *np.zeros(
            (2, 0, max_width + 1), np.int32
        )
        for width in range(max_width, 0, -1):
            new_word_idx = np.flatnonzero(counts == width)
            new_symbols = np.full(
                (len(new_word_idx), width + 1), self._no_token, np.int32
            )
            new_symbols[:, :-1] = token_ids[
                starts[new_word_idx, None] + np.arange(width)
            ]
            word_idx, symbols = np.append(word_idx, new_word_idx), np.vstack(
                [symbols, new_symbols]
            )
            ranks = np.vstack(
                [ranks, self._ranks(new_symbols, np.roll(new_symbols, -1, axis=1))]
            )

            pos = ranks.argmin(axis=1)
            min_ranks = ranks[np.arange(len(pos)), pos]
            done = min_ranks == _NO_RANK
            (
                token_ids[starts[word_idx[done], None] + np.arange(width)],
                counts[word_idx[done]],
            ) = (symbols[done, :-1], width)

            active = np.flatnonzero(~done)
            word_idx = word_idx[active]
            pos = pos[active]
            rows = np.arange(len(active))
            symbols, ranks = symbols.take(active, axis=0), ranks.take(active, axis=0)
            prefix_mask = np.tri(width, dtype=bool).take(pos, axis=0)
            symbols, ranks = (
                np.where(prefix_mask, values[:, :-1], values[:, 1:])
                for values in (symbols, ranks)
            )
            symbols[rows, pos] = merged = self._merged[min_ranks[active]]
            ranks[rows, pos] = self._ranks(merged, symbols[rows, pos + 1])
            ranks[rows, pos - 1] = self._ranks(symbols[rows, pos - 1], merged)

    @cached_property
    def _rank_of_pair(self) -> dict[int, int]:
        return dict(zip(self._pairs.tolist(), self._pair_ranks.tolist(), strict=True))

    def _merge_long(self, word: np.ndarray) -> list[int]:
        padded = np.append(word, self._no_token)
        symbols = padded.tolist()
        ranks = self._ranks(padded, np.roll(padded, -1)).tolist()
        prev_pos = list(range(-1, len(word)))
        next_pos = list(range(1, len(word) + 2))
        heap = [(rank, pos) for pos, rank in enumerate(ranks) if rank != _NO_RANK]
        heapq.heapify(heap)
        while heap:
            rank, pos = heapq.heappop(heap)
            if rank != ranks[pos]:
                continue
            removed_pos = next_pos[pos]
            symbols[pos], symbols[removed_pos], ranks[removed_pos] = (
                int(self._merged[rank]),
                self._no_token,
                _NO_RANK,
            )
            next_pos[pos], prev_pos[next_pos[removed_pos]] = next_pos[removed_pos], pos
            for left, right in ((prev_pos[pos], pos), (pos, next_pos[pos])):
                ranks[left] = self._rank_of_pair.get(
                    symbols[left] << 32 | symbols[right], _NO_RANK
                )
                if ranks[left] != _NO_RANK:
                    heapq.heappush(heap, (ranks[left], left))
        return [symbol for symbol in symbols if symbol != self._no_token]


def encode(docs: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Tokenize ``text`` into ``token_ids``. Added tokens are recognised, but no special tokens are inserted.

    Null or empty text produces no tokens, and long text is never truncated. When pairs have the same
    rank, the leftmost merges first. All rows are preserved, including duplicates and rows with nulls in
    other columns. An existing ``token_ids`` column is overwritten, and empty input gives empty output.
    """

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        return {"token_ids": tokenizer.encode(batch["text"])}

    return annotate(docs, encode_batch, "token_ids array<int>")


def decode(df: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` text column.

    Null and unknown ids are skipped, a null list decodes to an empty string, and invalid UTF-8 becomes U+FFFD.
    """

    def decode_batch(batch: pa.RecordBatch) -> Columns:
        return {"decoded": tokenizer.decode(batch["token_ids"])}

    return annotate(df, decode_batch, "decoded string", ["token_ids"])


def round_trip(docs: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Combine :func:`encode` and :func:`decode`, using one Python worker per task instead of two."""

    def round_trip_batch(batch: pa.RecordBatch) -> Columns:
        token_ids = tokenizer.encode(batch["text"])
        return {"token_ids": token_ids, "decoded": tokenizer.decode(token_ids)}

    return annotate(docs, round_trip_batch, "token_ids array<int>, decoded string")


def _hash_slots(pairs: np.ndarray) -> np.ndarray:
    return (pairs.view(np.uint64) * _SLOT_MULTIPLIER >> 64 - _SLOT_BITS).view(np.int64)


def _regex_mask(strings: pa.Array, pattern: str) -> np.ndarray:
    return pc.match_substring_regex(strings, pattern).to_numpy(zero_copy_only=False)


def _words(text: str, has_unassigned: bool) -> list[str]:
    """Pre-tokenize ``text``, using the much slower ``tokenizers`` library only when the Unicode version matters."""
    if has_unassigned:
        return [
            text[start:end]
            for _, (start, end) in ByteLevel(add_prefix_space=False).pre_tokenize_str(
                text
            )
        ]
    return WORD_PATTERN.findall(text, concurrent=False)
