"""Suffix arrays of byte shards by induced sorting, in whole-array steps."""

from __future__ import annotations

import numpy as np


def suffix_types(text: np.ndarray) -> np.ndarray:
    """True where a suffix is smaller than the one after it; the last suffix counts as larger than its (empty) successor."""
    n = len(text)
    change = np.flatnonzero(text[1:] != text[:-1])
    following = np.searchsorted(change, np.arange(n))
    rising = np.append(text[change + 1] > text[change], False)
    return rising[following]


def packed_words(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one big-endian number, zeros after the end."""
    padded = np.concatenate((text, np.zeros(8, np.uint8)))
    return np.lib.stride_tricks.as_strided(padded, (len(text), 8), (1, 1)).copy().view(">u8").ravel().astype(np.uint64)


def sorted_leftmost(words: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """Leftmost-smaller suffixes in order of their first ``depth`` bytes at least.

    Their substrings up to the next such suffix are named in order; names are then joined to pairs, pairs to
    fours and so on, each level sorting the names of the one below, until the order covers the depth.
    """
    if not len(starts):
        return starts
    n = len(words)
    ends = np.append(starts[1:], n - 1) + 1
    length = np.minimum(ends - starts, depth)
    rank, offset = np.zeros(len(starts), np.int64), 0
    open_ = np.arange(len(starts))
    while len(open_):
        left = np.clip(length[open_] - offset, 0, 8)
        part = words[np.minimum(starts[open_] + offset, n - 1)]
        # A substring that ends where another goes on is the larger one, as the other descends from that byte;
        # only the last one runs into the end of the text, which is smaller than any byte.
        final = open_ == len(starts) - 1
        part = np.where((left < 8) & ~final, part | np.uint64(2**64 - 1) >> (8 * left).astype(np.uint64), part)
        left = np.where(final & (left < 8), 9, left)
        order = np.lexsort((-left, part, rank[open_]))
        a, b, c = rank[open_][order], part[order], left[order]
        new = np.concatenate(([True], (a[1:] != a[:-1]) | (b[1:] != b[:-1]) | (c[1:] != c[:-1])))
        heads = np.flatnonzero(new)
        sub = np.empty(len(open_), np.int64)
        sub[order] = heads[np.cumsum(new) - 1]
        first = np.searchsorted(a, a)  # names stay in the range that their group had
        own = np.empty(len(open_), np.int64)
        own[order] = first
        rank[open_] += sub - own
        offset += 8
        open_ = open_[length[open_] > offset]
        open_ = open_[np.bincount(rank)[rank[open_]] > 1]
    covered, step = 1, 1
    while covered < depth:
        follow = np.append(rank[step:], np.full(min(step, len(rank)), -1))[:len(rank)] + 1
        order = np.lexsort((follow, rank))
        new = np.concatenate(([True], (rank[order][1:] != rank[order][:-1]) | (follow[order][1:] != follow[order][:-1])))
        rank[order] = np.cumsum(new) - 1
        if new.all():
            break
        step, covered = 2 * step, 2 * covered
    return starts[np.argsort(rank, kind="stable")]


def induce(text: np.ndarray, smaller: np.ndarray, given: list[np.ndarray], upward: bool) -> list[np.ndarray]:
    """Order of the larger (``upward``) or smaller suffixes by first byte, induced from the given ones.

    Going up the alphabet, each suffix in order places the suffix one byte longer at the end of its bucket, if
    that one is larger than it; going down, the smaller ones are placed from the back. Suffixes that stay in the
    bucket being read follow in waves, as long as the run of equal bytes.
    """
    filled: list[list[np.ndarray]] = [[] for _ in range(256)]
    for byte in range(256) if upward else range(255, -1, -1):
        wave = np.concatenate(filled[byte]) if filled[byte] else np.zeros(0, np.int64)
        whole = [wave]
        queue = [wave, None]
        while queue:
            read = queue.pop(0)
            if read is None:
                read = given[byte] if upward else given[byte][::-1]
            longer = read[read > 0] - 1
            longer = longer[smaller[longer] != upward]
            first = text[longer]
            here = longer[first == byte]
            if len(here):
                whole.append(here)
                queue.insert(0, here)
            away, first = longer[first != byte], first[first != byte]
            if len(away):
                order = np.argsort(first, kind="stable")
                cuts = np.flatnonzero(np.diff(first[order])) + 1
                for part in np.split(away[order], cuts):
                    filled[text[part[0]]].append(part)
        filled[byte] = [np.concatenate(whole)]
    return [f[0] if upward else f[0][::-1] for f in filled]


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """All suffixes in order of their first ``depth`` bytes at least; suffixes equal that far stand together."""
    if not len(text):
        return np.zeros(0, np.int64)
    smaller = suffix_types(text)
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    ordered = sorted_leftmost(packed_words(text), leftmost, depth)
    buckets = [ordered[text[ordered] == b] for b in range(256)]
    last = len(text) - 1  # larger than its empty successor, so it leads its bucket
    larger = induce_with_last(text, smaller, buckets, last)
    small = induce(text, smaller, larger, upward=False)
    return np.concatenate([x for pair in zip(larger, small, strict=True) for x in pair])


def induce_with_last(text: np.ndarray, smaller: np.ndarray, buckets: list[np.ndarray], last: int) -> list[np.ndarray]:
    """Larger suffixes in order; the text's last suffix is induced by the end of the text before all others."""
    padded = np.append(text, 0)
    # An end marker of its own: position last + 1 is read first, in the lowest bucket, and places the last suffix.
    types = np.append(smaller, True)
    marked = [np.concatenate(([last + 1], buckets[0])), *buckets[1:]]
    if text[last] == 0:
        raise ValueError("shards end with a byte other than zero")
    return induce(padded, types, marked, upward=True)


def common_prefix_at_least(text: np.ndarray, order: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """For each start, in suffix order, whether it shares ``length`` bytes with the start before it.

    The comparison runs in text order, where neighbouring starts read neighbouring bytes.
    """
    chosen = np.zeros(len(text), bool)
    chosen[starts] = True
    order = order[chosen[order]]
    before = np.full(len(text), -1)
    before[order[1:]] = order[:-1]
    words, shared = packed_words(text), np.flatnonzero(before >= 0)
    for offset in [*range(0, length - 8, 8), length - 8]:
        shared = shared[words[shared + offset] == words[before[shared] + offset]]
    same = np.zeros(len(text), bool)
    same[shared] = True
    return order, same[order]
