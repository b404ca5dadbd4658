"""Suffix arrays by two-stage sorting, in numpy, exact to a given depth."""

from __future__ import annotations

import numpy as np


def words_at(text: np.ndarray, depth: int) -> np.ndarray:
    """The eight bytes from each position on as one big-endian number; zeros follow the text."""
    padded = np.concatenate([text, np.zeros(depth + 16, np.uint8)])
    value = np.zeros(len(padded) - 7, np.uint64)
    for k in range(8):
        value = value << np.uint64(8) | padded[k : k + len(value)]
    return value


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Positions of all suffixes, sorted by their first ``depth`` bytes at least.

    Suffixes smaller than their successors are sorted directly.  The order of the
    others follows: a scan over the buckets of first bytes, from the smallest, puts
    the predecessor of each suffix, if larger, at the next free place of its bucket.
    A suffix that begins with the same ``depth`` bytes as another is next to it or to
    one like it.
    """
    n = len(text)
    if not n:
        return np.zeros(0, np.int64)
    change = np.append(np.flatnonzero(text[:-1] != text[1:]), n - 1)
    rises = np.append(text[change[:-1]] < text[change[:-1] + 1], False)
    is_small = np.repeat(rises, np.diff(change, prepend=-1))
    small = _sort_directly(np.flatnonzero(is_small), words_at(text, depth), depth)
    small_ends = np.searchsorted(text[small], np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    waiting[text[-1]].append(np.array([n - 1]))
    done = []
    for byte in range(256):
        bucket = waiting[byte]
        last = np.concatenate(bucket) if bucket else np.zeros(0, np.int64)
        bucket = [last]
        while len(last):  # predecessors that begin with the same byte
            last = last[last > 0] - 1
            last = last[text[last] == byte]
            bucket.append(last)
        bucket.append(small[small_ends[byte] : small_ends[byte + 1]])
        whole = np.concatenate(bucket)
        done.append(whole)
        before = whole[whole > 0] - 1
        first = text[before]
        before, first = before[first > byte], first[first > byte]
        order = np.argsort(first, kind="stable")
        before, first = before[order], first[order]
        for part in np.split(before, np.flatnonzero(np.diff(first)) + 1) if len(before) else []:
            waiting[text[part[0]]].append(part)
    return np.concatenate(done)


def _sort_directly(at: np.ndarray, words: np.ndarray, depth: int) -> np.ndarray:
    """Sort positions by ``depth`` bytes, eight at a time; only ties are looked at again."""
    at = at[np.argsort(words[at])]
    value = words[at]
    group = np.cumsum(np.append(True, value[1:] != value[:-1])[: len(at)])
    for skip in range(8, depth, 8):
        same = np.flatnonzero(group[1:] == group[:-1])
        tied = np.union1d(same, same + 1)
        if not len(tied):
            break
        value = words[np.minimum(at[tied] + skip, len(words) - 1)]
        order = np.lexsort((value, group[tied]))
        at[tied] = at[tied][order]
        new = np.zeros(len(at), bool)
        value = value[order]
        new[tied[1:]] = (value[1:] != value[:-1]) & (group[tied[1:]] == group[tied[:-1]])
        group = group + np.cumsum(new)
    return at


def repeats_previous(order: np.ndarray, words: np.ndarray, length: int) -> np.ndarray:
    """Whether each position in ``order`` has at least ``length`` bytes in common with the one before it."""
    same = np.ones(len(order), bool)
    same[:1] = False
    for skip in range(0, length, 8):
        shift = np.uint64(8 * max(0, skip + 8 - length))
        value = words[np.minimum(order + skip, len(words) - 1)] >> shift
        same[1:] &= value[1:] == value[:-1]
    return same
