"""Tokenize texts into templates: token sequences in which numbers, names and units are typed placeholders.

A token is a 64-bit hash of its case-folded text, with its kind encoded in the lowest bits. Punctuation is dropped.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import regex
import xxhash

from shoptrail.llm.arrays import (
    GOLDEN_GAMMA,
    to_list_array,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)
from shoptrail.llm.words import Words

WORD, NUMBER, NAME, UNIT = range(4)
KIND_BITS = 3

# Spelled-out English numbers.
NUMBER_WORDS = frozenset(
    """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion
    dozen""".split()
)
# Singular forms of units of length, mass, volume, time, currency and other quantities.
UNITS = frozenset(
    """mm cm m km millimeter millimetre centimeter centimetre meter metre kilometer kilometre inch foot ft yard mile
    mg g kg milligram gram kilogram kilo ounce oz pound lb ton tonne
    ml l milliliter millilitre liter litre cup pint quart gallon
    second sec minute min hour hr day week month year
    cent penny dollar euro yen yuan rupee peso usd eur gbp $ € £ ¥
    percent % degree ° mph kph watt volt calorie acre hectare""".split()
)
_PLURALS = {"inches": "inch", "feet": "foot", "pennies": "penny"} | {
    f"{unit}s": unit for unit in UNITS
}
# English words that often start a sentence, and so are not classified as names when capitalized.
SENTENCE_OPENERS = frozenset(
    """a an the this that these those each every all some no i you he she it we they his her its their there
    what which who whom whose when where why how if then and but or so after before while since because
    in on at of to for from with by as is are was were be do does did can could would should
    find calculate compute solve determine suppose assume given let explain""".split()
)

# Matches a number with its separators, one character of a script without spaces, a unit symbol, or a run of letters.
_TOKEN = regex.compile(
    r"\d+(?:[.,:/]\d+)*|[\p{Han}\p{Hiragana}\p{Katakana}$€£¥%°]|[[\p{L}\p{M}]--[\p{Han}\p{Hiragana}\p{Katakana}]]+",
    regex.VERSION1,
)
_PLACEHOLDERS = mix64(np.arange(4, dtype=np.uint64))
_INVERSE_GOLDEN_GAMMA = np.uint64(pow(int(GOLDEN_GAMMA), -1, 1 << 64))


@dataclass(frozen=True)
class Tokenization:
    """The ``tokens`` of a batch of texts. If ``masked``, numbers, names and units are hashed as placeholders."""

    masked: bool
    tokens: np.ndarray
    offsets: np.ndarray

    @cached_property
    def words_before(self) -> np.ndarray:
        """The number of plain words (tokens other than numbers, names and units) before each position."""
        return lengths_to_offsets(self.tokens & KIND_BITS == WORD)

    def keys(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        """Hash each window in constant time, regardless of its width. Windows may cross text boundaries."""
        prefix_sums, scales = self._running_hash
        return mix64((prefix_sums[ends] - prefix_sums[starts]) * scales[ends]).view(
            np.int64
        )

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the row index of the text containing each position."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def tokens_of(self, starts: np.ndarray, ends: np.ndarray) -> pa.ListArray:
        """Return the unmasked tokens of each window."""
        widths = ends - starts
        return to_list_array(
            self.tokens[concat_ranges(starts, widths)].view(np.int64),
            lengths_to_offsets(widths),
        )

    @cached_property
    def _running_hash(self) -> tuple[np.ndarray, np.ndarray]:
        """Prefix sums of the position-weighted tokens, and the factors that make a hash position-independent."""
        if self.masked:
            kinds = (self.tokens & KIND_BITS).view(np.int64)
            values = np.where(kinds == WORD, self.tokens, _PLACEHOLDERS[kinds])
        else:
            values = self.tokens >> 2
        values *= np.cumprod(np.broadcast_to(_INVERSE_GOLDEN_GAMMA, len(values)))
        prefix_sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values, out=prefix_sums[1:])
        return prefix_sums, np.cumprod(np.broadcast_to(GOLDEN_GAMMA, len(prefix_sums)))


def tokenize_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, Tokenization]]:
    """Pair each batch with each tokenization (literal and masked) of its ``text`` column."""
    return (
        (batch, tokenization)
        for batch in batches
        for tokenization in _iter_tokenizations(batch["text"])
    )


def _iter_tokenizations(texts: pa.Array) -> Iterator[Tokenization]:
    """Yield the case-insensitive literal tokenization, then the masked one, which collapses adjacent names."""
    words = Words.split(texts).expand(_tokenize_word, pa.uint64())
    tokens = words.distinct.to_numpy()[words.codes]
    yield Tokenization(False, tokens, words.offsets)
    is_name = tokens & KIND_BITS == NAME
    continuations = np.setdiff1d(
        np.flatnonzero(is_name[1:] & is_name[:-1]) + 1, words.offsets
    )
    yield Tokenization(
        True,
        np.delete(tokens, continuations),
        words.offsets - np.searchsorted(continuations, words.offsets),
    )


def _tokenize_word(word: str) -> tuple[int, ...]:
    stripped = word.rstrip(".,")
    if stripped.isascii() and stripped.isalpha():
        return (_hash_token(stripped),)
    return tuple(map(_hash_token, _TOKEN.findall(unicodedata.normalize("NFKC", word))))


def _hash_token(text: str) -> int:
    normalized = text.casefold()
    normalized = _PLURALS.get(normalized, normalized)
    if text[0].isdigit() or normalized in NUMBER_WORDS:
        kind = NUMBER
    elif normalized in UNITS:
        kind = UNIT
    else:
        kind = (
            NAME if text[0].isupper() and normalized not in SENTENCE_OPENERS else WORD
        )
    return xxhash.xxh3_64_intdigest(normalized.encode()) & ~KIND_BITS | kind
