"""Suffix arrays by induced sorting, and the common prefixes of neighbouring suffixes, for one shard of text.

A suffix is S-type if it is smaller than the next one, else L-type; a leftmost
S-type one starts a piece of text that runs to the next such start.  These
pieces are sorted and named by rank.  Names of pieces give names of two pieces
in a row, those names of four, and so on, until no two suffixes that start a
piece have the same name.  Their order then induces that of all others in two
passes over the buckets of first symbols.
"""

from __future__ import annotations

import numpy as np

WORD = 4  # 16-bit symbols compared at once
LONG = 1 << 12


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes of 16-bit symbols in order; the last symbol must be 0 and stand nowhere else."""
    n = len(text)
    if n < 3:
        return np.arange(n, dtype=np.int32)[::-1].copy()
    change = np.flatnonzero(text[1:] != text[:-1])
    small = np.ones(n, bool)
    small[:-1] = np.repeat(text[change] < text[change + 1], np.diff(change, prepend=-1))
    first = (np.flatnonzero(small[1:] & ~small[:-1]) + 1).astype(np.int32)
    order = induced(text, small, first)
    is_first = np.zeros(n, bool)
    is_first[first] = True
    order = order[is_first[order]]
    # Equal pieces get one name.  A piece reaches to the start of the next, that symbol included.
    length = np.zeros(n, np.int32)
    length[first] = np.diff(first, append=n - 1) + 1
    same = length[order[1:]] == length[order[:-1]]
    a, b = order[1:][same], order[:-1][same]
    same[same] = common_prefix(text, a, b, length[a]) >= length[a]
    if same.any():
        name = np.zeros(n, np.int64)
        name[order] = np.maximum.accumulate(np.where(np.r_[False, same], 0, np.arange(len(order))))
        order = first[sorted_names(name[first])]
    return induced(text, small, order)


def sorted_names(name: np.ndarray) -> np.ndarray:
    """Order of the suffixes of a text of names; a name is the number of suffixes with a smaller one."""
    n, reach = len(name), 1
    order = np.argsort(name, kind="stable")
    rank = np.r_[name, 0]
    places = np.arange(n)
    while True:
        # Only places that share their rank with a neighbour are still open.
        own = rank[order[places]]
        equal = own[1:] == own[:-1]
        places = places[np.r_[equal, False] | np.r_[False, equal]]
        if not len(places):
            return order
        rows = order[places]
        key = rank[rows] * (n + 1) + np.where(rows + reach < n, rank[np.minimum(rows + reach, n)] + 1, 0)
        by_key = np.argsort(key, kind="stable")
        rows, key = rows[by_key], key[by_key]
        order[places] = rows
        rank[rows] = np.maximum.accumulate(np.where(np.r_[True, key[1:] != key[:-1]], places, 0))
        reach *= 2


def induced(text: np.ndarray, small: np.ndarray, order: np.ndarray) -> np.ndarray:
    """The suffix array that the leftmost S-type suffixes in ``order`` induce."""
    n, symbols = len(text), int(text.max()) + 1
    size = np.bincount(text, minlength=symbols)
    end = np.cumsum(size)
    begin = end - size
    out = np.zeros(n, np.int32)

    def put(entries: np.ndarray, free: np.ndarray, step: int) -> None:
        """Store ``entries`` from the ``free`` place of their buckets on, up- or downwards."""
        symbol = text[entries]
        by_symbol = np.argsort(symbol, kind="stable")
        each = np.bincount(symbol, minlength=symbols)
        start = free - step * (np.cumsum(each) - each)
        out[np.repeat(start, each) + step * np.arange(len(entries))] = entries[by_symbol]
        free += step * each

    def before(entries: np.ndarray, kind: bool) -> np.ndarray:
        """The suffixes one to the left that are of the wanted kind."""
        left = entries[entries > 0] - 1
        return left[small[left] == kind]

    used = np.flatnonzero(size)
    last = end - 1
    put(order[::-1], last, -1)
    given = last + 1
    head = begin.copy()
    for c in used:
        done = begin[c]
        while done < head[c]:
            entries = out[done : head[c]]
            done = head[c]
            put(before(entries, False), head, 1)
        put(before(out[given[c] : end[c]], False), head, 1)
    last = end - 1
    for c in used[:0:-1]:
        done = end[c] - 1
        while done > last[c]:
            entries = out[last[c] + 1 : done + 1][::-1]
            done = last[c]
            put(before(entries, True), last, -1)
        put(before(out[begin[c] : head[c]][::-1], True), last, -1)
    return out


def common_prefix(text: np.ndarray, a: np.ndarray, b: np.ndarray, limit: np.ndarray | int) -> np.ndarray:
    """How many symbols the suffixes at ``a`` and ``b`` have in common; those past ``limit`` may not all be counted."""
    padded = np.r_[text, np.zeros(WORD, np.uint16)]  # the last symbol stands nowhere else, so no match reaches here
    words = np.ndarray(len(text), np.uint64, padded.data, strides=(2,))
    out = np.zeros(len(a), np.int64)
    limit = np.broadcast_to(limit, len(a))
    rows = np.flatnonzero(a != b)
    while len(rows):
        differ = words[a[rows] + out[rows]] ^ words[b[rows] + out[rows]]
        whole = differ == 0
        part = differ[~whole]
        out[rows[~whole]] += sum((part & np.uint64((1 << 16 * i) - 1) == 0).astype(np.int64) for i in range(1, WORD))
        rows = rows[whole]
        out[rows] += WORD
        rows = rows[out[rows] < limit[rows]]
        if len(rows) and out[rows[0]] >= LONG:
            break
    for row in rows.tolist():  # few and very long
        i, j, step = int(a[row] + out[row]), int(b[row] + out[row]), LONG
        while step:
            width = min(step, len(text) - max(i, j))
            if width > 0 and np.array_equal(text[i : i + width], text[j : j + width]):
                i, j, step = i + width, j + width, 2 * step
            else:
                step //= 2
        out[row] = i - a[row]
    return out


def permuted_common_prefixes(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each position in the text, what its suffix has in common with the one before it in ``order``.

    The value falls by exactly one from a position to the next wherever both
    suffixes continue the same match, so only the first positions of matches
    are compared.
    """
    n = len(text)
    previous = np.full(n, -1, np.int32)
    previous[order[1:]] = order[:-1]
    fresh = previous <= 0
    fresh[0] = True
    fresh[1:] |= text[:-1] != text[np.maximum(previous[1:] - 1, 0)]
    starts = np.flatnonzero(fresh)
    known = np.zeros(len(starts), np.int64)
    some = previous[starts] >= 0
    known[some] = common_prefix(text, starts[some], previous[starts[some]], n)
    return np.repeat(known + starts, np.diff(starts, append=n)) - np.arange(n)
