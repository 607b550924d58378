"""A byte-level BPE vocabulary with incremental, byte-by-byte encoding.

Dropping the last token of a BPE encoding leaves the encoding of the preceding text, so storing the last token of each
prefix of a word determines the encodings of all its prefixes. That token is found by merging the new byte leftwards.
The merge candidates are the tokens on the right spine of the preceding token's merge tree, smallest first. The byte
merges with the first candidate whose own next merge has lower priority, and the process repeats from the new start.
"""

from __future__ import annotations

import functools
import json
import re
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from skyframe.llm.words import (
    NON_SPACE,
    byte_class,
    byte_mask,
    string_slices,
    to_utf8_buffer,
)

# The characters with Unicode's White_Space property.
WHITE_SPACE = "\t\n\v\f\r " + "".join(
    map(
        chr,
        [
            0x85,
            0xA0,
            0x1680,
            *range(0x2000, 0x200B),
            0x2028,
            0x2029,
            0x202F,
            0x205F,
            0x3000,
        ],
    )
)

# Byte-level vocabularies map these bytes to their own code points, and the rest to consecutive ones from U+0100.
_PRINTABLE_BYTES = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_UNPRINTABLE_BYTES = dict(enumerate(sorted(set(range(256)) - _PRINTABLE_BYTES), 0x100))
_WIDE_SPACE_ENDINGS = [
    int.from_bytes(space.encode()[-2:]) for space in WHITE_SPACE if not space.isascii()
]
_PUNCTUATION = '.,;:!?")#*$%&'
_LETTER = byte_class(rb"[A-Za-z]")
_CLOSING = byte_class(f"[{_PUNCTUATION}]".encode())
# Matches a single short word of Latin, Greek or Cyrillic letters, which needs no pre-tokenization.
_PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-įΑ-ΡΣ-ώА-я]{1,32}$"
_CACHE_BYTES, _BYTES_PER_ENTRY = 56 << 20, 140


def spelled_bytes(symbols: str) -> bytes:
    """Decode byte-level BPE symbols to raw bytes."""
    return symbols.translate(_UNPRINTABLE_BYTES).encode("latin-1")


class Vocabulary:
    """The tokens and merges of a ``tokenizers`` JSON file. That library is used only to normalise and pre-tokenize.

    Tokens are indexed in creation order: single bytes from 0, end-of-word bytes from 256 (if the vocabulary has
    them), and merges from 512. ``ids`` and ``lengths`` map each index to its token id and length in bytes.
    """

    def __init__(self, config_json: str):
        config = json.loads(config_json)
        model = config["model"]
        suffix = model.get("end_of_word_suffix")
        self.word_end = 256 if suffix else 0
        self._keeps_space = config["pre_tokenizer"]["type"] == "ByteLevel"
        self.keeps_text = self._keeps_space and not (config["normalizer"] or suffix)
        self.special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }

        longest_first = sorted(self.special_ids, key=len, reverse=True)
        self._specials = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        tokenizer = _build_pre_tokenizer(config)
        self._normalise = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._splitter = tokenizer.pre_tokenizer

        symbols = {chr(value): value for value in _PRINTABLE_BYTES} | {
            chr(c): v for c, v in _UNPRINTABLE_BYTES.items()
        }
        tokens = symbols | {
            symbol + suffix: 256 + value for symbol, value in symbols.items() if suffix
        }
        self.lengths = [1] * 512
        self._right_halves = [-1] * 512
        self._merges: dict[int, dict[int, int]] = {}
        for token, merge in enumerate(model["merges"], 512):
            pair = merge.split(" ") if isinstance(merge, str) else merge
            left, right = (tokens.get(part) for part in pair)
            if (
                None in (left, right)
                or tokens.setdefault("".join(pair), token) != token
            ):
                raise ValueError("every merge must make a new token from earlier ones")
            self._merges.setdefault(right, {})[left] = token
            self.lengths.append(self.lengths[left] + self.lengths[right])
            self._right_halves.append(right)
        self.ids = {token: model["vocab"][name] for name, token in tokens.items()}

    def split_specials(self, text: str) -> list[str]:
        """Split into alternating ordinary text and special tokens, starting and ending with ordinary text."""
        return self._specials.split(text)

    def split_words(self, text: str) -> list[bytes]:
        """Normalise ordinary text and pre-tokenize it into words."""
        return [
            spelled_bytes(word)
            for word, _ in self._splitter.pre_tokenize_str(self._normalise(text))
        ]

    def plain_words(self, chunks: list[str]) -> list[bytes]:
        """Batched equivalent of ``split_words`` for single-word chunks."""
        joined = self._normalise(".".join(chunks)).encode()
        return (joined if self._keeps_space else joined.replace(b" ", b"")).split(b".")[
            : len(chunks)
        ]

    def extend(self, last_tokens: Sequence[int], start: int, token: int) -> int:
        """Return the last token after appending a one-byte ``token`` to a prefix of ``start`` bytes.

        ``last_tokens`` holds the last token of each prefix.
        """
        while start and (merges_by_left := self._merges.get(token)):
            left = last_tokens[start]
            rank_limit = len(self.lengths)
            merged = -1
            while left >= 0:
                if merges_by_left.get(left, rank_limit) < rank_limit:
                    merged = merges_by_left[left]
                left, rank_limit = self._right_halves[left], left
            if merged < 0:
                break
            start = start + self.lengths[token] - self.lengths[merged]
            token = merged
        return token

    def extend_all(
        self, last_tokens: np.ndarray, starts: np.ndarray, tokens: np.ndarray
    ) -> np.ndarray:
        """Vectorised ``extend``: update ``tokens`` in place and return the new start offsets.

        In ``last_tokens``, -1 marks a word's empty prefix.
        """
        pairs, merged_by_pair, lengths, right_children = self._arrays
        starts, active = starts.copy(), np.arange(len(starts))
        while len(active):
            merged = np.full(len(active), -1)
            pending = np.arange(len(active))
            left = last_tokens[starts[active]]
            right = tokens[active]
            rank_limit = np.full(len(active), len(lengths))
            while len(valid := np.flatnonzero(left >= 0)):
                pending = pending[valid]
                left = left[valid]
                right = right[valid]
                rank_limit = rank_limit[valid]
                candidates = merged_by_pair[
                    pairs.get_indexer(right * len(lengths) + left)
                ]
                merged[pending[candidates < rank_limit]] = candidates[
                    candidates < rank_limit
                ]
                left, rank_limit = right_children[left], left
            active = active[merged >= 0]
            merged = merged[merged >= 0]
            starts[active] += lengths[tokens[active]] - lengths[merged]
            tokens[active] = merged
        return starts

    @functools.cached_property
    def id_table(self) -> np.ndarray:
        """``ids`` as an array."""
        return np.array(
            [self.ids.get(token, -1) for token in range(len(self.lengths))], np.int32
        )

    @functools.cached_property
    def _arrays(self) -> tuple[pd.Index, np.ndarray, np.ndarray, np.ndarray]:
        size = len(self.lengths)
        merged = {
            right * size + left: token
            for right, by_left in self._merges.items()
            for left, token in by_left.items()
        }
        return (
            pd.Index(list(merged)),
            np.array([*merged.values(), size]),
            *np.array([self.lengths, self._right_halves]),
        )


def _build_pre_tokenizer(config: dict) -> Tokenizer:
    return Tokenizer.from_str(
        json.dumps(config | {"model": config["model"] | {"vocab": {}, "merges": []}})
    )


def _require_supported(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {"type": None}
    steps = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    unsupported_options = ("single_word", "lstrip", "rstrip", "normalized")

    def pre_tokenize(text: str) -> list[str]:
        return [
            word
            for word, _ in _build_pre_tokenizer(config).pre_tokenizer.pre_tokenize_str(
                text
            )
        ]

    if (
        model["type"] != "BPE"
        or any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        )
        or steps[-1]["type"] != "ByteLevel"
        or steps[-1]["add_prefix_space"]
        or (len(steps) == 1 and not pre_tokenizer.get("use_regex", True))
        or (config["decoder"] or steps[-1])["type"] != "ByteLevel"
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in unsupported_options
        )
        or any(
            set(token["content"]) & set(WHITE_SPACE + _PUNCTUATION)
            for token in config["added_tokens"]
        )
        or (len(steps) > 1 and pre_tokenize("ab.\n c") != ["ab", ".", "c"])
    ):
        raise ValueError(
            "only plain byte-level BPE tokenizers that split text into words are supported"
        )


class TokenizerFile:
    """A broadcastable tokenizer definition. Each worker builds its own lookup tables and cache of recent chunks.

    Texts are chunked at boundaries that no word spans, even if the text is truncated. Most chunks are a single word.
    """

    def __init__(self, path: str):
        self._definition = Path(path).read_text(encoding="utf-8")
        _require_supported(json.loads(self._definition))
        self._known: dict[str, bytes] = {}
        self._known_bytes = 0

    @functools.cached_property
    def vocabulary(self) -> Vocabulary:
        return Vocabulary(self._definition)

    def map_chunks(
        self,
        texts: pa.Array,
        func: Callable[[Vocabulary, list[str], list[str]], Iterable[bytes]],
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply ``func`` to the chunks of each text and return the results as per-text offsets and int32 values.

        ``func`` receives only the distinct chunks missing from this worker's cache, as two lists: single plain
        words and all other chunks. It must return its results in that order.
        """
        data, text_offsets = to_utf8_buffer(texts)
        bounds = _chunk_bounds(data, text_offsets)
        chunks = string_slices(data, bounds).dictionary_encode()
        distinct = chunks.dictionary.to_numpy(zero_copy_only=False)
        if self._known_bytes > _CACHE_BYTES:
            self._known, self._known_bytes = {}, 0
        results = np.fromiter(map(self._known.get, distinct), object, len(distinct))
        cache_misses = np.flatnonzero(np.equal(results, None))
        is_plain = pc.match_substring_regex(
            chunks.dictionary.take(cache_misses), _PLAIN_WORD_PATTERN
        ).to_numpy(zero_copy_only=False)
        plain = distinct[cache_misses[is_plain]].tolist()
        others = distinct[cache_misses[~is_plain]].tolist()
        computed = np.fromiter(
            func(self.vocabulary, plain, others), object, len(cache_misses)
        )
        results[np.append(cache_misses[is_plain], cache_misses[~is_plain])] = computed
        self._known.update(zip(plain + others, computed))
        self._known_bytes += _BYTES_PER_ENTRY * len(computed) + sum(
            map(len, [*plain, *others, *computed])
        )
        values, offsets = to_utf8_buffer(
            pa.array(results, pa.large_binary()).take(chunks.indices)
        )
        return offsets[np.searchsorted(bounds, text_offsets)] // 4, np.frombuffer(
            values, np.int32
        )


def _chunk_bounds(data: bytes, text_offsets: np.ndarray) -> np.ndarray:
    """Find chunk boundaries: at text ends, before whitespace runs, after single newlines, and between a letter and punctuation."""
    non_space = byte_mask(data, NON_SPACE)
    codes = np.frombuffer(data, np.uint8)
    is_letter = byte_mask(data + b" ", _LETTER)
    spaces = np.flatnonzero(non_space[:-1] > non_space[1:]) + 1
    spaces = spaces[
        ~np.isin(
            codes[spaces - 2].astype(np.uint16) << 8 | codes[spaces - 1],
            _WIDE_SPACE_ENDINGS,
        )
    ]
    is_boundary = np.append(
        False, is_letter[:-1] & byte_mask(data + b" ", _CLOSING)[1:]
    )
    is_boundary[spaces] = is_boundary[text_offsets] = True
    is_boundary[spaces[(codes[spaces] == ord("\n")) & is_letter[spaces + 1]] + 1] = True
    return np.flatnonzero(is_boundary)
