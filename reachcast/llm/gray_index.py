"""A hierarchical index of 64-bit fingerprints in Gray-code order.

Sorted by Gray rank, fingerprints that share leading bits lie side by side. Each
level of the index groups the rows that share eight bits more than the level
above, and keeps those bits once, as a masked pattern of the group. A search
compares groups from the top down and adds up how many bits their patterns
differ in; once that sum passes the limit, both groups are dropped whole.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Pairs compared at once; bounds memory.
SLICE = 1 << 21


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """The places of codewords in the reflected Gray sequence."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


@dataclass
class Level:
    pattern: np.ndarray  # the eight bits that this level adds, per group
    first: np.ndarray  # first child in the level below, per group, and the end


def build(codes: np.ndarray, group: np.ndarray, known_bits: int) -> tuple[np.ndarray, list[Level]]:
    """The order of the rows and the index levels from the top; rows of a group share `known_bits`."""
    order = np.lexsort((gray_rank(codes), group))
    codes, group = codes[order], group[order]
    new = np.ones(len(codes), bool)
    new[1:] = group[1:] != group[:-1]
    starts = []
    for bits in range(known_bits, 65, 8):
        prefix = codes >> np.uint64(64 - bits)
        new[1:] |= prefix[1:] != prefix[:-1]
        starts.append(np.flatnonzero(new))
    levels = []
    for depth, rows in enumerate(starts):
        pattern = (codes[rows] >> np.uint64(64 - known_bits - 8 * depth)).astype(np.uint8)
        below = starts[min(depth + 1, len(starts) - 1)]
        levels.append(Level(pattern, np.append(np.searchsorted(below, rows), len(below))))
    return order, levels


def joined_groups(codes: np.ndarray, group: np.ndarray, known_bits: int, max_bits: int) -> np.ndarray:
    """For every row the smallest row that a chain of links within its group reaches.

    `codes` are distinct within a group. Two rows are linked when they differ in
    `max_bits` bits or fewer.
    """
    order, levels = build(codes, group, known_bits)
    label = np.arange(len(codes))
    tops = np.arange(len(levels[0].pattern))
    stack = [(0, tops, tops, np.zeros(len(tops), np.uint8))]
    while stack:
        depth, left, right, differing = stack.pop()
        if depth == len(levels) - 1:
            apart = left != right
            _unite(label, left[apart], right[apart])
            continue
        first = levels[depth].first
        counts = (first[left + 1] - first[left]) * (first[right + 1] - first[right])
        if len(left) > 1 and counts.sum() > SLICE:
            half = len(left) // 2
            stack += [(depth, left[half:], right[half:], differing[half:]),
                      (depth, left[:half], right[:half], differing[:half])]
            continue
        pair = np.repeat(np.arange(len(left)), counts)
        nth = np.arange(len(pair)) - np.repeat(np.cumsum(counts) - counts, counts)
        width = (first[right + 1] - first[right])[pair]
        a, b = first[left][pair] + nth // width, first[right][pair] + nth % width
        once = (left[pair] != right[pair]) | (a <= b)
        a, b, pair = a[once], b[once], pair[once]
        pattern = levels[depth + 1].pattern
        total = differing[pair] + np.bitwise_count(pattern[a] ^ pattern[b])
        near = total <= max_bits
        stack.append((depth + 1, a[near], b[near], total[near]))
    reached = np.empty_like(label)
    smallest = np.full(len(label), len(label))
    np.minimum.at(smallest, label, order)
    reached[order] = smallest[label]
    return reached


def _unite(label: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Give linked rows, and all that carry their labels, the smallest label."""
    while len(left):
        a, b = label[left], label[right]
        apart = a != b
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(up := label[label], label):
            label[:] = up
