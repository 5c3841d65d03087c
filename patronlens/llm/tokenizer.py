"""Wrappers that apply public tokenizers to distinct pre-tokens instead of whole texts.

A pre-token is a span of text that the tokenizer never merges with its neighbours, so a text's token ids are the
concatenated ids of its pre-tokens. Text is split before a space or line feed that follows a visible character,
and before a full stop or comma that follows an ASCII letter. Most pre-tokens recur, and a cache lookup is much
cheaper than encoding.
"""

import os
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from patronlens.errors import ConfigurationError
from patronlens.llm.batches import TokenizedTexts, build_list_array, split_texts

_ENCODE_BATCH_SIZE = 10_000
# Sentinel prepended to the first pre-token of a text, which some tokenizers encode differently.
_TEXT_START = "\x00"
# Non-ASCII whitespace, plus the block character that SentencePiece uses as its space marker.
_UNICODE_SPACES = "\x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000\u2581" + "".join(
    map(chr, range(0x2000, 0x200B))
)
_PROBE_TEXTS = (
    "",
    " ",
    "Most of the e.g. U.S. files, too.\nIt's  1,000.5 \n\n x\ty ",
    "  été.\r\n▁ a\xa0 b,\n",
)


class Tokenizer:
    """Wrapper for a sentencepiece ``.model`` file or a tokenizers ``.json`` file. Adds no BOS or EOS token.

    ``lead_in`` is a dummy prefix for tokenizers that would otherwise treat every pre-token as the start of a text.
    It is prepended before encoding, and its ids are stripped from the result.
    """

    def __init__(self, content: bytes, is_sentencepiece: bool, lead_in: str):
        self._content = content
        self._is_sentencepiece = is_sentencepiece
        self._lead_in = lead_in

    def __reduce__(self):
        return Tokenizer, (self._content, self._is_sentencepiece, self._lead_in)

    @cached_property
    def _library(self):
        if self._is_sentencepiece:
            return sentencepiece.SentencePieceProcessor(model_proto=self._content)
        backend = tokenizers.Tokenizer.from_buffer(self._content)
        backend.no_truncation()
        backend.no_padding()
        return backend

    def encode(self, texts: list[str]) -> list[list[int]]:
        if self._is_sentencepiece:
            return self._library.encode(texts, num_threads=1)
        return [
            self._library.encode(text, add_special_tokens=False).ids for text in texts
        ]

    def encode_pretokens(self, pretokens: pa.Array) -> pa.ListArray:
        """Return the token ids of each pre-token as it would be encoded within its text."""
        if len(pretokens) > _ENCODE_BATCH_SIZE:
            batches = (
                pretokens.slice(start, _ENCODE_BATCH_SIZE)
                for start in range(0, len(pretokens), _ENCODE_BATCH_SIZE)
            )
            return pa.concat_arrays(map(self.encode_pretokens, batches))
        words = pretokens.to_pylist()
        n_prefix_ids = len(self.encode([self._lead_in])[0])
        encoded = self.encode(
            [
                word[1:] if word[0] == _TEXT_START else self._lead_in + word
                for word in words
            ]
        )
        if n_prefix_ids:
            encoded = [
                ids if word[0] == _TEXT_START else ids[n_prefix_ids:]
                for word, ids in zip(words, encoded)
            ]
        return build_list_array(
            np.fromiter(chain.from_iterable(encoded), np.int32), list(map(len, encoded))
        )


def load_tokenizer(name: str, directory: str | None = None) -> Tokenizer:
    """Load a tokenizer from ``directory`` (default ``$TOKENIZER_DIR``). Only the driver needs the file.

    Raises ``ConfigurationError`` if the probe texts show that the tokenizer merges across pre-token boundaries.
    """
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ConfigurationError(
            f"name the folder that holds {name}, or set TOKENIZER_DIR"
        )
    content = Path(directory, name).read_bytes()
    for lead_in in ("", "a"):
        tokenizer = Tokenizer(content, name.endswith(".model"), lead_in)
        if TextEncoder(tokenizer).encode(
            pa.array(_PROBE_TEXTS)
        ).to_pylist() == tokenizer.encode(list(_PROBE_TEXTS)):
            return tokenizer
    raise ConfigurationError(
        f"{name} merges across words or punctuation, so it cannot be applied to pre-tokens"
    )


def split_pretokens(texts: pa.Array) -> TokenizedTexts:
    """Split non-null texts into pre-tokens. Every text yields at least one, which may be empty."""
    return split_texts(
        pc.binary_join_element_wise(_TEXT_START, texts.cast(pa.string()), ""),
        _find_pretoken_boundaries,
    )


def _find_pretoken_boundaries(utf8: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the bytes that start a pre-token."""
    prev_byte = np.roll(utf8, 1)
    is_space_boundary = ((utf8 == ord(" ")) | (utf8 == ord("\n"))) & (
        prev_byte > ord(" ")
    )
    after_non_ascii = np.flatnonzero(is_space_boundary & (prev_byte > 0x7F))
    prev_three_bytes = sum(
        utf8[after_non_ascii - lag].astype(np.int32) << 8 * (lag - 1)
        for lag in (1, 2, 3)
    )
    space_codes = [int.from_bytes(space.encode()) for space in _UNICODE_SPACES]
    is_space_boundary[
        after_non_ascii[
            np.isin(prev_three_bytes, space_codes)
            | np.isin(prev_three_bytes & 0xFFFF, space_codes)
        ]
    ] = False
    prev_lower = prev_byte | 0x20
    return is_space_boundary | ((utf8 == ord(".")) | (utf8 == ord(","))) & (
        prev_lower >= ord("a")
    ) & (prev_lower <= ord("z"))


class TextEncoder:
    """Encodes whole texts, caching the token ids of up to ``capacity`` pre-tokens across calls."""

    def __init__(self, tokenizer: Tokenizer, capacity: int = 1_000_000):
        self._tokenizer = tokenizer
        self._capacity = capacity
        self._known = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        self._make_room()
        pretokens = split_pretokens(texts)
        cache_indices = pretokens.places_in(self._known)
        cache_misses = pretokens.distinct.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(
            len(cache_misses)
        )
        self._known, self._ids = (
            pa.concat_arrays([self._known, cache_misses]),
            pa.concat_arrays(
                [self._ids, self._tokenizer.encode_pretokens(cache_misses)]
            ),
        )
        ids = self._ids.take(cache_indices[pretokens.codes])
        return pa.ListArray.from_arrays(ids.offsets.take(pretokens.offsets), ids.values)

    def _make_room(self) -> None:
        """Evict the newer half of the cache (the rarer pre-tokens) while it exceeds its entry or byte limit."""
        while (
            len(self._known) > self._capacity
            or self._known.nbytes > 24 * self._capacity
        ):
            half = len(self._known) // 2
            self._known, self._ids = self._known[:half], self._ids[:half]
