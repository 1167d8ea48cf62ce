"""Repeated strings of one shard by external induced suffix sorting.

Suffixes are L if larger than the one after them, else S. The S suffixes that
follow an L are sorted first, by naming what lies between them and recursing on
the names. They then induce all L suffixes in ascending order, and those induce
all S suffixes in descending order: a suffix taken from the queue of its first
byte puts the suffix before it in the queue of that byte. Queues are taken in
the order of bytes, which makes them one priority queue; what exceeds its memory
lies on disk. Each entry carries the length of the prefix it shares with its
neighbour, so repeats show without comparing text again.
"""

from __future__ import annotations

from collections.abc import Iterator
from tempfile import TemporaryFile

import numpy as np

CAP = 30_000  # common prefixes are not counted further
BLOCK = 1 << 17
ENTRY = np.dtype([("at", "<i8"), ("common", "<i2")])


class ByteQueues:
    """A queue of suffix entries for each first byte; blocks beyond ``memory`` bytes go to a file."""

    def __init__(self, memory: int):
        self.memory, self.held = memory, 0
        self.blocks: list[list] = [[] for _ in range(256)]
        self.file = TemporaryFile()

    def put(self, byte: int, entries: np.ndarray) -> None:
        if self.held + entries.nbytes > self.memory:
            start = self.file.seek(0, 2)
            self.file.write(entries.tobytes())
            self.blocks[byte].append((start, len(entries)))
        else:
            self.held += entries.nbytes
            self.blocks[byte].append(entries)

    def _load(self, block) -> np.ndarray:
        if isinstance(block, tuple):
            self.file.seek(block[0])
            return np.frombuffer(self.file.read(block[1] * ENTRY.itemsize), ENTRY)
        self.held -= block.nbytes
        return block

    def take(self, byte: int) -> np.ndarray | None:
        """The oldest entries of ``byte``, up to about ``BLOCK``; None if there are none."""
        blocks, n, size = self.blocks[byte], 0, 0
        while n < len(blocks) and size < BLOCK:
            size += blocks[n][1] if isinstance(blocks[n], tuple) else len(blocks[n])
            n += 1
        some = [self._load(b) for b in blocks[:n]]
        del blocks[:n]
        return np.concatenate(some) if some else None

    def take_newest(self, byte: int) -> np.ndarray | None:
        """The block of ``byte`` that was put last; None if there is none."""
        return self._load(self.blocks[byte].pop()) if self.blocks[byte] else None


def _entries(at: np.ndarray, common: np.ndarray | int) -> np.ndarray:
    out = np.empty(len(at), ENTRY)
    out["at"], out["common"] = at, common
    return out


class Inducer:
    """Takes suffixes in sorted order and queues those before them that are of ``kind``."""

    def __init__(self, text: np.ndarray, is_s: np.ndarray, kind: bool, memory: int):
        self.text, self.is_s, self.kind, self.queues = text, is_s, kind, ByteQueues(memory)
        self.since = np.full(256, -1, np.int16)  # least common prefix since a byte's last entry; -1 before its first

    def feed(self, entries: np.ndarray) -> None:
        for k in range(0, len(entries), BLOCK):
            self._feed(entries[k : k + BLOCK])

    def _feed(self, entries: np.ndarray) -> None:
        common, before = entries["common"], entries["at"] - 1
        source = np.flatnonzero((before >= 0) & (self.is_s[before] == self.kind))
        byte = self.text[before[source]]
        order = np.argsort(byte, kind="stable")
        source, byte = source[order], byte[order]
        first = np.flatnonzero(np.diff(byte, prepend=-1 if not len(byte) else int(byte[0]) - 1))
        least = [common]  # least[k][i] is the minimum of 2 ** k values from i
        while 2 << (len(least) - 1) <= len(common):
            half = 1 << (len(least) - 1)
            least.append(np.minimum(least[-1][:-half], least[-1][half:]))
        start = np.zeros(len(source), np.int64)
        start[1:] = source[:-1] + 1
        start[first] = 0
        length = source - start + 1
        level = np.frexp(length)[1] - 1
        shared = np.empty(len(source), np.int16)
        for k in np.unique(level):
            of = level == k
            shared[of] = np.minimum(least[k][start[of]], least[k][source[of] - (1 << int(k)) + 1])
        shared[first] = np.minimum(shared[first], self.since[byte[first]])
        self.since = np.minimum(self.since, common.min())
        tail = np.append(np.minimum.accumulate(common[::-1])[::-1], CAP)
        last = np.append(first[1:], len(source)) - 1 if len(first) else first
        self.since[byte[last]] = tail[source[last] + 1]
        found = _entries(before[source], np.minimum(shared + 1, CAP))
        for a, b in zip(first, last + 1):
            self.queues.put(int(byte[a]), found[a:b])


def _words(text: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Eight bytes from each position as one number; zeros beyond the end."""
    at = np.minimum(at, len(text) - 8)  # the text ends in zeros
    return text[at[:, None] + np.arange(8)].view(">u8")[:, 0].astype(np.uint64)


def _refine(rank: np.ndarray, of: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Splits equal ranks among ``of`` by ``key``; returns those still not alone.

    A rank is the number of suffixes known to be smaller, so splitting one
    group leaves all others as they are.
    """
    order = np.argsort(key, kind="stable")
    order = order[np.argsort(rank[of[order]], kind="stable")]
    of, key = of[order], key[order]
    old = rank[of]
    group = np.flatnonzero(np.diff(old, prepend=-1))
    part = np.flatnonzero((np.diff(old, prepend=-1) != 0) | np.append(True, key[1:] != key[:-1]))
    sizes = np.diff(part, append=len(of))
    rank[of] = old + np.repeat(part, sizes) - np.repeat(group, np.diff(group, append=len(of)))
    return of[np.repeat(sizes, sizes) > 1]


def _sort_starts(text: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """Order of the suffixes at ``starts`` by their first ``depth`` bytes at least.

    Ranks cover the text up to the next start; they are then joined over twice
    as many starts each time, two bytes a start at least.
    """
    reach = np.diff(starts, append=len(text))
    rank = np.zeros(len(starts), np.int64)
    open_ = _refine(rank, np.arange(len(starts)), _words(text, starts))
    done, waiting = 8, open_
    while len(waiting) and done < depth:
        far = np.unique(rank[waiting[reach[waiting] >= done]])  # groups whose names go on
        at = np.minimum(np.searchsorted(far, rank[waiting]), len(far) - 1)
        waiting = waiting[far[at] == rank[waiting]] if len(far) else waiting[:0]
        if len(waiting):
            waiting = _refine(rank, waiting, _words(text, starts[waiting] + done))
        done += 8
    open_ = open_[np.bincount(rank, minlength=len(rank))[rank[open_]] > 1]
    step = 1
    while step <= depth and len(open_):
        ahead = open_ + step
        open_ = _refine(rank, open_, np.where(ahead < len(rank), rank[np.minimum(ahead, len(rank) - 1)] + 1, 0))
        step *= 2
    return np.argsort(rank, kind="stable")


def _common_prefixes(text: np.ndarray, sorted_: np.ndarray, depth: int) -> np.ndarray:
    """Bytes each suffix shares with the one before it in order, up to ``depth`` or a little more."""
    out = np.zeros(len(sorted_), np.int16)
    open_ = np.arange(1, len(sorted_))
    for done in range(0, depth, 8):
        if not len(open_):
            break
        apart = _words(text, sorted_[open_] + done) ^ _words(text, sorted_[open_ - 1] + done)
        equal = 8 - (np.frexp(apart.astype(np.float64))[1] + 7) // 8
        # Rounding to a float may lift the highest bit over a byte's edge.
        equal += (apart != 0) & (equal < 8) & (apart >> np.minimum(8 * (7 - equal), 63).astype(np.uint64) == 0)
        out[open_] += equal.astype(np.int16)
        open_ = open_[apart == 0]
    return out


def repeated_starts(text: np.ndarray, length: int, memory: int = 64 << 20) -> np.ndarray:
    """Whether the ``length`` bytes from each position also start elsewhere in ``text``.

    ``text`` may be a memory-mapped file. It holds bytes from 1 to 254, with
    255 between strings, and ends in 16 zeros. A start with fewer than
    ``length`` bytes before the end of its string can be marked wrongly;
    callers leave those out.
    """
    n = len(text) - 16
    marked = np.zeros(n, bool)
    if n < length:
        return marked
    change = np.flatnonzero(np.diff(text[: n + 1]))  # the zero after the end is the smallest
    run_end = np.append(change, n) if change[-1] != n else change
    sizes = np.diff(run_end, prepend=-1)
    is_s = np.repeat(text[run_end] < text[np.minimum(run_end + 1, n + 1)], sizes)[: n + 1]

    def edge(larger: int, smaller: int) -> int:
        """Common prefix of an S and an L suffix with the same first byte."""
        runs = (int(run_end[np.searchsorted(run_end, at)]) - at for at in (larger, smaller))
        return min(*runs, CAP - 1) + 1

    def mark(entries: np.ndarray, previous: int | None) -> int:
        same = entries["common"] >= length
        marked[entries["at"][same]] = True
        marked[entries["at"][:-1][same[1:]]] = True
        if previous is not None and same[0]:
            marked[previous] = True
        return int(entries["at"][-1])

    starts = np.flatnonzero(is_s[1:n] & ~is_s[: n - 1]) + 1
    if len(starts):
        starts = starts[_sort_starts(text, starts, length)]
    common = _common_prefixes(text, starts, length)
    first = text[starts]
    bounds = np.searchsorted(first, np.arange(257))

    up = Inducer(text, is_s, False, memory)
    large = ByteQueues(memory)
    up.feed(_entries(np.array([n]), 0))
    for byte in range(1, 256):
        last = None
        while (block := up.queues.take(byte)) is not None:
            last = mark(block, last)
            large.put(byte, block)
            up.feed(block)
        if bounds[byte] < bounds[byte + 1]:
            some = _entries(starts[bounds[byte] : bounds[byte + 1]], common[bounds[byte] : bounds[byte + 1]])
            some["common"][0] = edge(int(some["at"][0]), last) if last is not None else 0
            up.feed(some)

    down = Inducer(text, is_s, True, memory)
    for byte in range(255, 0, -1):
        last = None
        while (block := down.queues.take(byte)) is not None:
            last = mark(block, last)
            down.feed(block)
        after = None  # what the next smaller L suffix shares with the one just taken
        while (block := large.take_newest(byte)) is not None:
            back = block[::-1].copy()
            if after is None:
                after = edge(last, int(back["at"][0])) if last is not None else 0
                if after >= length:
                    marked[[last, back["at"][0]]] = True
            back["common"][1:] = block["common"][:0:-1]
            back["common"][0], after = after, block["common"][0]
            down.feed(back)
    return marked
