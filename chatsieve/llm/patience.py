"""Patience diff of two sequences of hashed lines."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator, Sequence

Match = tuple[int, int]


def common_blocks(old: Sequence[int], new: Sequence[int]) -> list[range]:
    """Return the ranges of ``new`` that align line by line with a range of ``old``."""
    blocks: list[range] = []
    previous = None
    for old_pos, new_pos in align(old, new):
        start = (
            blocks.pop().start if previous == (old_pos - 1, new_pos - 1) else new_pos
        )
        blocks.append(range(start, new_pos + 1))
        previous = old_pos, new_pos
    return blocks


def moved_blocks(
    old: Sequence[int], new: Sequence[int], is_unmatched: Sequence[bool]
) -> Iterator[range]:
    """Yield common blocks that the alignment misses because they were moved or repeated.

    Each block is extended from a seed: an unmatched line of ``new`` and its first occurrence in
    ``old``. The caller may clear ``is_unmatched`` for a block's lines so they seed no more blocks.
    """
    first_positions = {line: pos for pos, line in reversed(list(enumerate(old)))}
    for seed, line in enumerate(new):
        if not is_unmatched[seed] or line not in first_positions:
            continue
        shift = first_positions[line] - seed
        start = seed
        stop = seed + 1
        while start > max(0, -shift) and new[start - 1] == old[start - 1 + shift]:
            start -= 1
        while stop < min(len(new), len(old) - shift) and new[stop] == old[stop + shift]:
            stop += 1
        yield range(start, stop)


def align(old: Sequence[int], new: Sequence[int]) -> list[Match]:
    """Return the positions of matching lines, in increasing order on both sides.

    Only lines that occur exactly once on each side are reliable anchors. The longest increasing
    subsequence of anchors is matched first, and the gaps between them are aligned the same way. In
    a gap without anchors, only the common prefix and suffix are matched.
    """
    matches: list[Match] = []
    gaps = [(range(len(old)), range(len(new)))]
    while gaps:
        old_range, new_range = gaps.pop()
        if not old_range or not new_range:
            continue
        old_unique, new_unique = _unique_line_positions(
            old, old_range
        ), _unique_line_positions(new, new_range)
        candidates = [
            (old_unique[line], pos)
            for line, pos in new_unique.items()
            if line in old_unique
        ]
        anchors = _longest_increasing_subsequence(candidates)
        if not anchors:
            matches += _match_prefix_and_suffix(old, new, old_range, new_range)
            continue
        matches += anchors
        bounds = [
            (old_range.start - 1, new_range.start - 1),
            *anchors,
            (old_range.stop, new_range.stop),
        ]
        gaps += [
            (range(a + 1, c), range(b + 1, d))
            for (a, b), (c, d) in zip(bounds, bounds[1:])
        ]
    return sorted(matches)


def _unique_line_positions(lines: Sequence[int], line_range: range) -> dict[int, int]:
    positions: dict[int, int] = {}
    for pos in line_range:
        positions[lines[pos]] = -1 if lines[pos] in positions else pos
    return {line: pos for line, pos in positions.items() if pos >= 0}


def _longest_increasing_subsequence(matches: list[Match]) -> list[Match]:
    """Find the longest subsequence of matches that increases in ``old``, using patience sorting.

    The matches must already be ordered by their position in ``new``.
    """
    pile_tops: list[Match] = []
    predecessors: dict[Match, Match | None] = {}
    for match in matches:
        pile = bisect_left(pile_tops, match)
        predecessors[match] = pile_tops[pile - 1] if pile else None
        pile_tops[pile : pile + 1] = [match]
    subsequence = pile_tops[-1:]
    while subsequence and (previous := predecessors[subsequence[-1]]):
        subsequence.append(previous)
    return subsequence[::-1]


def _match_prefix_and_suffix(
    old: Sequence[int], new: Sequence[int], old_range: range, new_range: range
) -> list[Match]:
    matches: list[Match] = []
    for direction in (1, -1):
        prefix_len = len(matches)
        for old_pos, new_pos in zip(
            old_range[prefix_len:][::direction], new_range[prefix_len:][::direction]
        ):
            if old[old_pos] != new[new_pos]:
                break
            matches.append((old_pos, new_pos))
    return matches
