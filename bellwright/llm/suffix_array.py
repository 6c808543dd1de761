"""Find maximal repeats with an enhanced suffix array (Abouelhoda, Kurtz and Ohlebusch, 2004).

The array is sparse: it indexes only suffixes that start at an anchor. A repeat may therefore start
before the suffixes in its interval, so it is extended to the left until the first mismatch.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple


class Repeat(NamedTuple):
    """A repeat spanning ``left`` bytes before an anchor and ``right`` bytes after it.

    ``members`` lists the indexes of the segments that contain it.
    """

    left: int
    right: int
    members: list[int]


def common_prefix_length(a: bytes, b: bytes) -> int:
    length = min(len(a), len(b))
    diff_bits = int.from_bytes(a[:length]) ^ int.from_bytes(b[:length])
    return length - (diff_bits.bit_length() + 7) // 8


def lcp_intervals(
    strings: Sequence[bytes], members: Sequence[int], min_depth: int
) -> Iterator[tuple[int, list[int]]]:
    """Yield the depth and members of each LCP interval at least ``min_depth`` deep, bottom-up."""
    order = sorted(members, key=strings.__getitem__)
    lcp = [common_prefix_length(strings[a], strings[b]) for a, b in pairwise(order)]
    stack = [(-1, 0)]
    for end, depth in enumerate([*lcp, -1], start=1):
        start = end - 1
        while depth < stack[-1][0]:
            interval_depth, start = stack.pop()
            if interval_depth >= min_depth:
                yield interval_depth, order[start:end]
        if depth > stack[-1][0]:
            stack.append((depth, start))


def maximal_repeats(
    segments: Sequence[tuple[bytes, int]], min_length: int
) -> Iterator[Repeat]:
    """Yield all maximal repeats spanning the anchors of ``(data, anchor offset)`` segments.

    A repeat is maximal if it cannot be extended on either side: its occurrences differ in the next
    byte, or one of them reaches a segment boundary.
    """
    suffixes = [data[anchor:] for data, anchor in segments]
    reversed_prefixes = [data[:anchor][::-1] for data, anchor in segments]
    min_depth = min_length - max(map(len, reversed_prefixes))
    for right, interval in lcp_intervals(suffixes, range(len(segments)), min_depth):
        candidates = [
            member
            for member in interval
            if len(reversed_prefixes[member]) + right >= min_length
        ]
        # Each LCP interval over the reversed prefixes is a left-maximal group.
        for left, members in lcp_intervals(
            reversed_prefixes, candidates, min_length - right
        ):
            next_bytes = {suffixes[member][right : right + 1] for member in members}
            if len(next_bytes) > 1 or b"" in next_bytes:
                yield Repeat(left, right, members)
