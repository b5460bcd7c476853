"""Suffix arrays by induced sorting, in numpy.

``suffix_order`` classifies suffixes as smaller or larger than their
successor, sorts the leftmost smaller ones, and induces all others from them in
one pass over the buckets in each direction. A bucket's suffixes are moved
together, so the passes take a step for each byte value, not for each suffix.
"""

from __future__ import annotations

import numpy as np


def _induce(text: np.ndarray, order: np.ndarray, smaller: np.ndarray, size: int) -> np.ndarray:
    """All suffixes in order, given the leftmost smaller ones in order."""
    counts = np.bincount(text, minlength=size)
    ends = np.cumsum(counts)
    starts = ends - counts
    array = np.full(len(text), -1, np.int64)

    def push(found: np.ndarray, at: np.ndarray, step: int, kind: bool) -> None:
        """Put the predecessors of ``found`` next in their buckets."""
        before = found[found > 0] - 1
        before = before[smaller[before] == kind]
        if len(before):
            letters = text[before]
            sort = np.argsort(letters, kind="stable")
            before, letters = before[sort], letters[sort]
            new = np.bincount(letters, minlength=size)
            place = np.arange(len(before)) - np.repeat(np.cumsum(new) - new, new)
            array[at[letters] + step * place] = before
            at += step * new

    heads, border = starts.copy(), np.searchsorted(text[order], np.arange(size + 1))
    for letter in np.flatnonzero(counts):  # larger suffixes, from the smallest bucket on
        done = starts[letter]
        while done < heads[letter]:
            done, found = heads[letter], array[done:heads[letter]]
            push(found, heads, 1, False)
        push(order[border[letter]:border[letter + 1]], heads, 1, False)
    tails = ends - 1
    for letter in np.flatnonzero(counts)[::-1]:  # smaller suffixes, from the largest bucket on
        done = ends[letter] - 1
        while done > tails[letter]:
            done, found = tails[letter], array[tails[letter] + 1:done + 1][::-1]
            push(found, tails, -1, True)
        push(array[starts[letter]:heads[letter]][::-1], tails, -1, True)
    array[0] = len(text) - 1
    return array


def _ranks(names: np.ndarray, apart: int, reach: int) -> np.ndarray:
    """Order of the name sequences that start at each place, over ``reach`` names at least."""
    if apart >= reach or names.max(initial=0) == len(names) - 1:
        return names
    after = np.zeros(len(names), np.int64)
    after[:-apart] = names[apart:] + 1
    return _ranks(np.unique(names * (len(names) + 1) + after, return_inverse=True)[1], 2 * apart, reach)


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Places of ``text`` in the order of the suffixes that start there.

    ``text`` has small integers and ends with its only 0. Suffixes that are equal
    over ``depth`` letters may come in any order.
    """
    size = int(text.max()) + 1
    turns = np.append(np.flatnonzero(text[:-1] != text[1:]), len(text) - 1)
    rises = np.append(text[turns[:-1]] < text[turns[:-1] + 1], True)
    smaller = np.repeat(rises, np.diff(turns, prepend=-1))
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    if len(leftmost) < 2:
        return _induce(text, leftmost, smaller, size)
    # Sort the substrings between leftmost smaller suffixes by a first induction ...
    sort = _induce(text, leftmost[np.argsort(text[leftmost], kind="stable")], smaller, size)
    number = np.full(len(text), -1, np.int64)
    number[leftmost] = np.arange(len(leftmost))
    sort = number[sort]
    sort = sort[sort >= 0]
    # ... and name them: neighbours in that order differ in length or in a letter.
    lengths = np.diff(leftmost, append=len(text)) + 1
    one, other = sort[:-1], sort[1:]
    new = lengths[one] != lengths[other]
    left, at = np.flatnonzero(~new), 0
    while len(left):
        left = left[lengths[one[left]] > at]
        a, b = leftmost[one[left]] + at, leftmost[other[left]] + at
        differs = text[np.minimum(a, len(text) - 1)] != text[np.minimum(b, len(text) - 1)]
        new[left[differs]] = True
        left, at = left[~differs], at + 1
    names = np.empty(len(leftmost), np.int64)
    names[sort] = np.append(0, np.cumsum(new))
    # A name spans two letters at least, which bounds how many names matter.
    ranks = _ranks(names, 1, depth // 2 + 1)
    return _induce(text, leftmost[np.argsort(ranks, kind="stable")], smaller, size)


def common_prefixes(text: np.ndarray, order: np.ndarray, starts: np.ndarray, most: int) -> np.ndarray:
    """For each place of ``text``, the letters it shares with the suffix before it in ``order``.

    Where the letters before both are equal, the value is one less than at the
    place before; only other places, and ``starts``, are compared letter by
    letter, up to ``most``. Values are right up to ``most`` less the distance to the start before.
    """
    before = np.empty(len(text), np.int64)
    before[order[1:]], before[order[0]] = order[:-1], order[0]
    direct = np.ones(len(text), bool)
    direct[1:] = (text[:-1] != text[before[1:] - 1]) | (before[1:] == 0)
    direct[starts] = True
    direct[order[0]] = True
    at = np.flatnonzero(direct)
    padded = np.concatenate([text.astype(np.uint8), np.zeros(most + 8, np.uint8)])
    words = np.ndarray((len(text) + most,), "<u8", padded, 0, (1,))
    shared = np.zeros(len(at), np.int64)
    left = np.flatnonzero(at != order[0])
    for k in range(0, most, 8):
        differ = words[at[left] + k] ^ words[before[at[left]] + k]
        ends = differ != 0
        lowest = differ[ends] & (~differ[ends] + np.uint64(1))
        shared[left[ends]] = k + (np.log2(lowest.astype(float)).astype(np.int64) >> 3)
        left = left[~ends]
    shared[left] = most
    gaps = np.diff(at, append=len(text))
    return np.repeat(shared + at, gaps) - np.arange(len(text))
