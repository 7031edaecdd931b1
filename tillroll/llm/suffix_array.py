"""Suffix arrays of byte strings by induced sorting, with vector operations.

A suffix is of type S if it is smaller than the next one, else of type L. The
leftmost S suffixes of each run are sorted first, by naming the substrings
between them and sorting the names; all others follow in two scans over the
buckets of first bytes, a bucket at a time.
"""

from __future__ import annotations

import numpy as np

_ODD = np.uint64(0x9E3779B97F4A7C15)


def _induce(text: np.ndarray, is_s: np.ndarray, seeds: np.ndarray, size: int) -> np.ndarray:
    """All suffixes in order, given the leftmost S suffixes in order within their buckets."""
    large: list[list[np.ndarray]] = [[] for _ in range(size)]
    small: list[list[np.ndarray]] = [[] for _ in range(size)]

    def deal(places: np.ndarray, buckets: list[list[np.ndarray]]) -> None:
        first = text[places]
        order = np.argsort(first, kind="stable")
        places, first = places[order], first[order]
        cuts = np.flatnonzero(np.diff(first)) + 1
        for part in np.split(places, cuts) if len(places) else []:
            buckets[text[part[0]]].append(part)

    def scan(bucket: int, buckets: list[list[np.ndarray]], of_type: bool) -> np.ndarray:
        """Let a bucket's suffixes place those before them; some join the same bucket and have their turn."""
        done = []
        while buckets[bucket]:
            now = np.concatenate(buckets[bucket])
            buckets[bucket] = []
            done.append(now)
            before = now[now > 0] - 1
            deal(before[is_s[before] == of_type], buckets)
        return np.concatenate(done) if done else seeds[:0]

    firsts = text[seeds]
    order = np.argsort(firsts, kind="stable")
    edges = np.searchsorted(firsts[order], np.arange(size + 1))
    ordered = seeds[order]
    large_done = []
    for bucket in range(size):
        large_done.append(scan(bucket, large, False))
        own = ordered[edges[bucket] : edges[bucket + 1]]
        deal(own[own > 0] - 1, large)
    small_done = []
    for bucket in reversed(range(size)):
        small_done.append(scan(bucket, small, True))
        before = large_done[bucket][::-1]
        before = before[before > 0] - 1
        deal(before[is_s[before]], small)
    parts = [np.array([len(text) - 1])]
    for bucket, others in zip(range(size), reversed(small_done)):
        parts += [large_done[bucket], others[::-1]]
    return np.concatenate(parts)


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Places of all suffixes of ``text`` in ascending order.

    The symbols are small non-negative integers, and the last one is 0 and occurs once.
    """
    text = text.astype(np.uint16)
    n, size = len(text), int(text.max()) + 1
    rises = np.diff(text.astype(np.int32))
    known = np.append(np.where(rises != 0, np.arange(n - 1), n), n - 1)
    next_change = np.minimum.accumulate(known[::-1])[::-1]
    is_s = np.append(rises, 1)[next_change] > 0
    leftmost = np.flatnonzero(is_s[1:] & ~is_s[:-1]) + 1
    if len(leftmost) > 1:
        # Sort the substrings from one leftmost S suffix to the next, then name them.
        order = _induce(text, is_s, leftmost, size)
        order = order[np.isin(order, leftmost, kind="table")]
        powers = np.cumprod(np.full(n, _ODD))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((text.astype(np.uint64) + np.uint64(1)) * powers)])
        at = np.searchsorted(leftmost, order)
        stops = np.append(leftmost[1:] + 1, n)[at]
        # Compare neighbours by length and hash: sums are shifted to the same power by cross-multiplication.
        value = sums[stops] - sums[order]
        same = (np.diff(stops - order) == 0) & (value[1:] * powers[order[:-1]] == value[:-1] * powers[order[1:]])
        names = np.empty(len(leftmost), np.int64)
        names[at] = np.cumsum(np.append(1, ~same))
        # Sort the rows of names by their first 1, 2, 4, ... names, until these tell all apart.
        step = 1
        while names.max() < len(names):
            pairs = names * (len(names) + 1) + np.append(names[step:], np.zeros(min(step, len(names)), np.int64))
            order = np.argsort(pairs)
            ranked = np.empty_like(names)
            ranked[order] = np.cumsum(np.diff(pairs[order], prepend=-1) != 0)
            names, step = ranked, 2 * step
        leftmost = leftmost[np.argsort(names, kind="stable")]
    return _induce(text, is_s, leftmost, size)


def permuted_common_prefixes(text: np.ndarray, suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each place, the suffix before it in the array (-1 for the first), and the length of their common prefix.

    From one place to the next the length falls by one where the symbols
    before both suffixes agree, so only the other places are compared.
    """
    n = len(text)
    earlier = np.full(n, -1)
    earlier[suffixes[1:]] = suffixes[:-1]
    places = np.arange(n)
    compared = (places == 0) | (earlier <= 0)
    compared[1:] |= text[:-1] != text[earlier[1:] - 1]
    mine = np.flatnonzero(compared & (earlier >= 0))
    lengths = np.zeros(n, np.int64)
    padded = np.concatenate([text.astype(np.uint16), np.arange(8, dtype=np.uint16)])
    words = np.ndarray((n + 4,), "<u8", padded.tobytes(), strides=(2,))
    a, b, active = mine.copy(), earlier[mine], mine
    while len(active):
        differ = words[a] ^ words[b]
        equal = differ == 0
        lengths[active] += np.where(equal, 4, np.bitwise_count((differ & -differ) - np.uint64(1)) // 16)
        active, a, b = active[equal], a[equal] + 4, b[equal] + 4
    last = np.maximum.accumulate(np.where(compared, places, 0))
    return earlier, np.maximum(lengths[last] - (places - last), 0)


def repeated_starts(strings: list[bytes], length: int) -> list[np.ndarray]:
    """For each string, which of its substrings of ``length`` bytes start anywhere else too.

    Entry i of a string's result is for the substring that starts at i.
    """
    sizes = np.array([len(s) for s in strings])
    ends = np.cumsum(sizes + 1)
    # Bytes become 2 to 257, 1 stands between strings and 0 at the end.
    text = np.frombuffer(b"\0".join(strings) + b"\0", np.uint8).astype(np.uint16) + 2
    text[ends - 1] = 1
    text = np.append(text, 0)
    earlier, common = permuted_common_prefixes(text, suffix_array(text))
    found = common >= length
    found[earlier[found]] = True
    return [found[end - 1 - size : max(end - length, end - 1 - size)] for size, end in zip(sizes, ends)]
