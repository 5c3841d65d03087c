"""Patience diff: align two sequences on the items that occur exactly once in each."""

from bisect import bisect_left
from collections import Counter
from collections.abc import Hashable, Sequence
from itertools import pairwise


def find_matching_blocks(
    old: Sequence[Hashable], new: Sequence[Hashable]
) -> list[tuple[int, int, int]]:
    """Return the matching blocks as (start in ``old``, start in ``new``, length), ascending in both sequences.

    The result is non-empty whenever the sequences have an item in common.
    """
    blocks = []
    for i, j in sorted(_find_aligned_pairs(old, new)):
        if blocks and i - blocks[-1][0] == j - blocks[-1][1] == blocks[-1][2]:
            blocks[-1][2] += 1
        else:
            blocks.append([i, j, 1])
    return [tuple(block) for block in blocks]


def _find_aligned_pairs(
    old: Sequence[Hashable], new: Sequence[Hashable]
) -> list[tuple[int, int]]:
    """Match each range's common prefix and suffix, anchor on the unique items between them, and repeat on the gaps."""
    pairs, ranges = [], [(0, len(old), 0, len(new))]
    while ranges:
        old_start, old_end, new_start, new_end = ranges.pop()
        while (
            old_start < old_end
            and new_start < new_end
            and old[old_start] == new[new_start]
        ):
            pairs.append((old_start, new_start))
            old_start, new_start = old_start + 1, new_start + 1
        while (
            old_start < old_end
            and new_start < new_end
            and old[old_end - 1] == new[new_end - 1]
        ):
            old_end, new_end = old_end - 1, new_end - 1
            pairs.append((old_end, new_end))
        if old_start == old_end or new_start == new_end:
            continue
        matches = _find_anchor_candidates(
            old[old_start:old_end], new[new_start:new_end]
        )
        anchors = _longest_increasing_subsequence(
            [(old_start + i, new_start + j) for i, j in matches]
        )
        if anchors:
            pairs += anchors
            boundaries = [(old_start - 1, new_start - 1), *anchors, (old_end, new_end)]
            ranges += [
                (i + 1, next_i, j + 1, next_j)
                for (i, j), (next_i, next_j) in pairwise(boundaries)
            ]
    return pairs


def _find_anchor_candidates(
    old: Sequence[Hashable], new: Sequence[Hashable]
) -> list[tuple[int, int]]:
    """Return index pairs of the common items unique on both sides, falling back to each common item's first indices."""
    old_indices = _first_indices(old)
    new_indices = _first_indices(new)
    counts = Counter([*old, *new])
    common = [
        (i, new_indices[item]) for item, i in old_indices.items() if item in new_indices
    ]
    return [(i, j) for i, j in common if counts[old[i]] == 2] or common


def _first_indices(items: Sequence[Hashable]) -> dict[Hashable, int]:
    indices = {}
    for index, item in enumerate(items):
        indices.setdefault(item, index)
    return indices


def _longest_increasing_subsequence(
    pairs: list[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Return the longest subsequence of pairs that increases in the second element, using patience sorting."""
    pile_tops, chains = [], [None]
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        chains[pile + 1 : pile + 2] = [(pair, chains[pile])]
    subsequence, chain = [], chains[-1]
    while chain:
        pair, chain = chain
        subsequence.append(pair)
    return subsequence[::-1]
