"""Byte-level BPE vocabularies in the JSON format of the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
import re
import string
from array import array
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers

from shoptrail.llm.arrays import to_list_array, python_values, utf8_bytes
from shoptrail.llm.prefix_encoder import PrefixEncoder
from shoptrail.llm.words import Words, memoize_short_words

# Prefix that distinguishes special tokens from other pre-tokens. The byte-level alphabet has no literal space.
_SPECIAL = " "
# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
_PROBE_TEXT = (
    "It's 1,234.5 km (roughly)!  Two\n\nlines:\ttab \n end-to-end, naïve.\nDone?\n"
)


class Tokenizer:
    """A BPE vocabulary and its tokenization rules.

    Broadcast it to tasks so that each worker builds its lookup tables once and frees them when it moves to other work.
    """

    def __init__(self, definition: str) -> None:
        self._definition = definition
        self._library = tokenizers.Tokenizer.from_str(definition)
        self._normalize = (
            self._library.normalizer.normalize_str if self._library.normalizer else str
        )
        self._pre_tokenizer = self._library.pre_tokenizer
        self._special_ids = {
            token.content: id_
            for id_, token in self._library.get_added_tokens_decoder().items()
        }
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._specials = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._cached_pre_tokens = memoize_short_words(self._pre_tokens)
        self._cached_ids = memoize_short_words(self._packed_ids)

    @classmethod
    def from_file(cls, filename: str, directory: str | None = None) -> Tokenizer:
        """Load a tokenizer from ``directory`` (default ``$TOKENIZER_DIR``). Executors do not need the file."""
        tokenizer = cls(
            Path(directory or os.environ.get("TOKENIZER_DIR", ""), filename).read_text(
                encoding="utf-8"
            )
        )
        tokenizer._require_supported()
        return tokenizer

    def __reduce__(self) -> tuple:
        return Tokenizer, (self._definition,)

    def pre_tokenize(self, texts: pa.Array) -> Words:
        """Split each text into pre-tokens: special tokens, and substrings whose boundaries BPE merges never cross."""
        return self._chunks(texts).expand(self._cached_pre_tokens)

    def count_pieces(self, pre_tokens: pa.Array) -> list[int]:
        """Return the number of tokens in each pre-token."""
        tokenize = self._library.model.tokenize
        return [
            1 if word.startswith(_SPECIAL) else len(tokenize(word))
            for word in python_values(pre_tokens)
        ]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the start offset of each text."""
        chunks = self._chunks(texts)
        packed = pa.array(
            list(map(self._cached_ids, python_values(chunks.distinct))), pa.binary()
        )
        data, offsets = utf8_bytes(packed.take(chunks.codes))
        ids = data.view(np.uint32)
        return ids, offsets[chunks.offsets] // ids.itemsize

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode the output of :meth:`encode` into texts. Special tokens are included and unknown ids are skipped."""
        unknown = np.flatnonzero(ids >= len(self._spellings))
        tokens = to_list_array(
            self._spellings.take(np.delete(ids, unknown)),
            offsets - np.searchsorted(unknown, offsets),
        )
        if (decoder := self._library.decoder) is None:
            return pc.binary_join(tokens, " ")
        return pa.array(
            [
                decoder.decode([text])
                for text in python_values(pc.binary_join(tokens, ""))
            ],
            pa.string(),
        )

    def _chunks(self, texts: pa.Array) -> Words:
        """Split texts at guaranteed pre-token boundaries, so that each distinct chunk is tokenized only once.

        Boundaries fall before the last character of a whitespace run, and between a letter and punctuation.
        """
        data, offsets = utf8_bytes(texts)
        byte_classes = self._cut_classes[data]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = (byte_classes[:-1] & 1 != 0) & (byte_classes[1:] & 2 != 0)
        # The start of the next text must not trigger a split in this text's trailing whitespace.
        is_boundary[offsets - 1] = False
        is_boundary[1:-1] |= (byte_classes[:-1] & 4 != 0) & (byte_classes[1:] & 8 != 0)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary).astype(np.int32)
        chunks = pa.StringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
        )
        return Words.of(chunks, np.searchsorted(boundaries, offsets))

    @cached_property
    def _cut_classes(self) -> np.ndarray:
        """Bit flags for each byte: 1 = whitespace, 2 = always ends a whitespace run, 4 = letter, 8 = punctuation."""
        special_bytes = set("".join(self._special_ids).encode())
        special_first_bytes = {content.encode()[0] for content in self._special_ids}
        classes = (
            set(b" \t\n") - special_bytes,
            set(range(0x21, 0x100))
            - set(_UNICODE_SPACE_LEAD_BYTES)
            - special_first_bytes,
            set(string.ascii_letters.encode()),
            set(string.punctuation.encode()) - special_bytes,
        )
        return np.array(
            [
                sum((byte in members) << bit for bit, members in enumerate(classes))
                for byte in range(256)
            ],
            "u1",
        )

    def _pre_tokens(self, text: str) -> tuple[str, ...]:
        pre_tokens = []
        for index, part in enumerate(self._specials.split(text)):
            if index % 2:
                pre_tokens.append(_SPECIAL + part)
            else:
                pre_tokens += [
                    word
                    for word, _ in self._pre_tokenizer.pre_tokenize_str(
                        self._normalize(part)
                    )
                ]
        return tuple(pre_tokens)

    def _packed_ids(self, text: str) -> bytes:
        ids = []
        for word in self._pre_tokens(text):
            ids += (
                [self._special_ids[word[1:]]]
                if word.startswith(_SPECIAL)
                else self._encoder.encode(word)
            )
        return array("I", ids).tobytes()

    @cached_property
    def _encoder(self) -> PrefixEncoder:
        model = json.loads(self._definition)["model"]
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        return PrefixEncoder(
            model["vocab"], merges, model.get("end_of_word_suffix") or ""
        )

    @cached_property
    def _spellings(self) -> pa.Array:
        return pa.array(
            map(self._library.id_to_token, range(self._library.get_vocab_size())),
            pa.string(),
        )

    def _require_supported(self) -> None:
        """Raise ``ValueError`` for options that would make the output differ from the ``tokenizers`` library's."""
        backend = self._library
        model = self._library.model
        added_tokens = backend.get_added_tokens_decoder().values()
        if not (
            isinstance(model, tokenizers.models.BPE)
            and not (
                model.dropout or model.continuing_subword_prefix or model.ignore_merges
            )
            and None
            not in map(
                backend.token_to_id, tokenizers.pre_tokenizers.ByteLevel.alphabet()
            )
            and isinstance(backend.decoder, tokenizers.decoders.ByteLevel | None)
            and not any(
                token.normalized or token.single_word or token.lstrip or token.rstrip
                for token in added_tokens
            )
        ):
            raise ValueError("only plain byte-level BPE vocabularies are supported")
        words = self._pre_tokenizer and self.pre_tokenize(pa.array([_PROBE_TEXT]))
        if not words or tuple(
            python_values(words.distinct.take(words.codes))
        ) != self._pre_tokens(_PROBE_TEXT):
            raise ValueError(
                "pre-tokens must end before white space and between letters and punctuation"
            )
