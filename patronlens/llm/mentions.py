"""Build the graph for a skip-chain conditional random field (CRF) from texts: tokens, features and edges.

A token is a word with its surrounding punctuation. It is a candidate if it contains an uppercase letter, a digit, an
at sign or a letter from a caseless script. Candidates become nodes, as do lowercase tokens similar to a candidate in
the same text. Other tokens only provide features for their neighbours, unless ``every_word`` makes them nodes too.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from patronlens.llm.batches import lengths_to_offsets, split_texts
from patronlens.llm.skip_chain import Graph

_STRIP_CHARS = string.whitespace + string.punctuation + "«»“”„‘’¿¡…"
_CANDIDATE_PATTERN = r"[0-9@\p{Lo}]|[\[(]at[\])]"
# Token suffix classes; the last match takes precedence. Chain edges only cross the first two.
_TOKEN_SUFFIXES = (" ", ") ", ", ", ": ", ". ", "\n")
_OTHER_ENDING = len(_TOKEN_SUFFIXES)
_LINE_END = _TOKEN_SUFFIXES.index("\n")
_N_TEMPLATES = 11
_MIN_TEMPLATE_SIZE = 16


@dataclass(frozen=True)
class Lexicon:
    """Vocabulary of words and word shapes with their own weights. Out-of-vocabulary values share a single weight."""

    entries: pa.Array

    @property
    def template_size(self) -> int:
        return max(len(self.entries) + 1, _MIN_TEMPLATE_SIZE)

    @property
    def n_features(self) -> int:
        return _N_TEMPLATES * self.template_size

    def numbers(self, values: pa.Array) -> np.ndarray:
        return pc.index_in(values, value_set=self.entries).fill_null(-1).to_numpy() + 1


class Mentions:
    """A tokenized batch of texts. ``nodes`` holds the positions of the tokens that may be PII."""

    def __init__(self, texts: pa.Array, every_word: bool = False):
        self._tokens = tokens = split_texts(
            texts, lambda utf8: (utf8 > ord(" ")) & (np.roll(utf8, 1) <= ord(" "))
        )
        self._starts = lengths_to_offsets(
            pc.utf8_length(tokens.distinct).to_numpy()[tokens.codes]
        )
        self._words = pc.ascii_rtrim_whitespace(tokens.distinct)
        self._cores = pc.utf8_trim(self._words, _STRIP_CHARS)
        lowercased = pc.utf8_lower(self._cores)
        is_candidate = pc.or_(
            pc.not_equal(lowercased, self._cores),
            pc.match_substring_regex(self._cores, _CANDIDATE_PATTERN),
        )
        shapes = _shapes(self._cores.filter(is_candidate))
        self._shapes = pc.replace_with_mask(
            pa.repeat("a", len(lowercased)), is_candidate, shapes
        )
        is_non_alpha = pc.invert(pc.utf8_is_alpha(lowercased))
        similarity_keys = pc.replace_with_mask(
            lowercased, is_non_alpha, _similarity_keys(lowercased.filter(is_non_alpha))
        )
        keys = (
            similarity_keys.dictionary_encode()
            .indices.to_numpy()[tokens.codes]
            .astype(np.int64)
        )
        keys += np.repeat(
            np.arange(len(tokens.offsets) - 1), np.diff(tokens.offsets)
        ) * len(similarity_keys)
        candidate_mask = is_candidate.to_numpy(zero_copy_only=False)[tokens.codes]
        is_word = pc.not_equal(self._cores, "").to_numpy(zero_copy_only=False)[
            tokens.codes
        ]
        self.nodes = np.flatnonzero(
            is_word if every_word else _is_in(keys, keys[candidate_mask])
        )
        self._owners = tokens.owners(self.nodes)
        self._keys, self._is_plain = keys[self.nodes], ~candidate_mask[self.nodes]
        self._chains = every_word | ~self._is_plain

    def lexicon(self, min_doc_freq: int) -> Lexicon:
        """Build a lexicon of the words and shapes that occur in at least ``min_doc_freq`` texts."""
        codes = self._tokens.codes
        text_indices = self._tokens.owners(np.arange(len(codes)))
        forms = self._words, self._cores, self._shapes
        occurrences = pa.concat_tables(
            pa.table({"entry": form.take(codes), "text": text_indices})
            for form in forms
        )
        doc_freqs = occurrences.group_by("entry").aggregate(
            [("text", "count_distinct")]
        )
        return Lexicon(
            doc_freqs.filter(pc.field("text_count_distinct") >= min_doc_freq)["entry"]
            .combine_chunks()
            .sort()
        )

    def labels_from(
        self, spans_by_text: list[list[tuple[int, int, int]]]
    ) -> np.ndarray:
        """Return each node's label from an overlapping (label, start, end) span in its text, or 0 if there is none."""
        labels = np.zeros(len(self._tokens.codes), np.int8)
        for text_start, spans in zip(self._starts[self._tokens.offsets], spans_by_text):
            for label, start, end in spans:
                first, last = (
                    np.searchsorted(
                        self._starts,
                        [text_start + start, text_start + end - 1],
                        side="right",
                    )
                    - 1
                )
                labels[first : last + 1] = label
        return labels[self.nodes]

    def graph(self, lexicon: Lexicon, pattern_labels: np.ndarray) -> Graph:
        """Build the graph: chain edges link adjacent nodes, skip edges link each to the next similar node in its text.

        Tokens that are nodes only through similarity to a candidate get no chain edges. Otherwise, common words
        such as "the" would connect the entire text.
        """
        word_ids, core_ids, shape_ids = map(
            lexicon.numbers, (self._words, self._cores, self._shapes)
        )
        suffix_ids = self._endings()
        has_lowercase_variant = _is_in(self._keys, self._keys[self._is_plain])
        templates = [
            *(self._at(shape_ids, shift) for shift in (-1, 0, 1)),
            *(self._at(word_ids, shift) for shift in (-2, -1)),
            *(self._at(core_ids, shift) for shift in (0, 1)),
            *(self._at(suffix_ids, shift, outside=_LINE_END) for shift in (-1, 0)),
            has_lowercase_variant,
            pattern_labels,
        ]
        features = (
            np.stack(templates)
            + lexicon.template_size * np.arange(_N_TEMPLATES)[:, None]
        )

        is_adjacent = (
            (np.diff(self.nodes) == 1)
            & (np.diff(self._owners) == 0)
            & self._chains[:-1]
            & self._chains[1:]
        )
        chain_heads = np.flatnonzero(
            is_adjacent & (self._at(suffix_ids, 0)[:-1] <= _TOKEN_SUFFIXES.index(") "))
        )
        key_order = np.argsort(self._keys, kind="stable")
        key_matches = np.flatnonzero(np.diff(self._keys[key_order]) == 0)
        return Graph(
            features,
            (
                (chain_heads, chain_heads + 1),
                (key_order[key_matches], key_order[key_matches + 1]),
            ),
        )

    def spans(
        self, graph: Graph, labels: np.ndarray
    ) -> list[tuple[int, int, int, int]]:
        """Return (text index, label, start, end) per chained run of one nonzero label, excluding outer punctuation."""
        heads, tails = graph.edges[0]
        same_label_heads = heads[labels[heads] == labels[tails]]
        labelled_nodes = np.flatnonzero(labels)
        spans = []
        for first, last in zip(
            np.setdiff1d(labelled_nodes, same_label_heads + 1),
            np.setdiff1d(labelled_nodes, same_label_heads),
        ):
            text_idx = self._owners[first]
            position = self.nodes[first]
            span_tokens = self._tokens.distinct.take(
                self._tokens.codes[position : self.nodes[last] + 1]
            )
            span_text = "".join(span_tokens.to_pylist()).rstrip(_STRIP_CHARS)
            trimmed_text = span_text.lstrip(
                _STRIP_CHARS.replace("(", "") if ")" in span_text else _STRIP_CHARS
            )
            end = int(
                self._starts[position] - self._starts[self._tokens.offsets[text_idx]]
            ) + len(span_text)
            spans.append((text_idx, labels[first], end - len(trimmed_text), end))
        return spans

    def _at(
        self, values_by_code: np.ndarray, shift: int, outside: int = 0
    ) -> np.ndarray:
        """Return the value of the token ``shift`` positions from each node, or ``outside`` if beyond the node's text."""
        positions = self.nodes + shift
        offsets = self._tokens.offsets
        in_bounds = (positions >= offsets[self._owners]) & (
            positions < offsets[self._owners + 1]
        )
        return np.where(
            in_bounds,
            values_by_code[self._tokens.codes.take(positions, mode="clip")],
            outside,
        )

    def _endings(self) -> np.ndarray:
        no_trailing_punct = pc.equal(
            pc.utf8_rtrim(self._words, _STRIP_CHARS), self._words
        ).to_numpy(zero_copy_only=False)
        suffix_ids = np.where(no_trailing_punct, 0, _OTHER_ENDING)
        for suffix_id, suffix in enumerate(_TOKEN_SUFFIXES[1:], 1):
            suffix_ids[
                pc.ends_with(self._tokens.distinct, suffix).to_numpy(
                    zero_copy_only=False
                )
            ] = suffix_id
        return suffix_ids


def _is_in(keys: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return pc.is_in(keys, value_set=pa.array(value_set)).to_numpy(zero_copy_only=False)


def _shapes(words: pa.Array) -> pa.Array:
    """Map words to shapes: ``Maria`` to ``Aa``, ``555-0199`` to ``000-0000``, and caseless-script words to ``x``."""
    rules = (
        (r"\p{Ll}[\p{Ll}\p{M}]*", "a"),
        (r"\p{Lo}[\p{Lo}\p{M}]*", "x"),
        (r"[\p{Lu}\p{M}]+", "A"),
        (r"[1-9]", "0"),
    )
    for pattern, replacement in rules:
        words = pc.replace_substring_regex(words, pattern, replacement)
    return words


def _similarity_keys(lowercased: pa.Array) -> pa.Array:
    """Return keys for matching similar tokens: a number's last four digits, or the first word of a name or address."""
    return pc.replace_substring_regex(
        lowercased, r"^[^\pL]*([0-9]{4})$|^(\pL+)[^\pL].*$", r"\1\2"
    )
