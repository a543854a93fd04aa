"""Lossless compression of token ids with an adaptive context-mixing range coder.

The ids are cut into blocks of ``BLOCK`` ids. Every block starts from empty context
tables and has its own checksum, so a damaged block never spoils another. All blocks
of a chunk are coded in step, one id of each at a time, as NumPy vectors.

Three predictions share the probability of the next id: the id that last followed the
two ids before it (order 2), the id that last followed the one before it (order 1),
and the frequencies of ids in the chunk (order 0, kept in the header). A context that
has been right lately gets a larger share; what is left goes to order 0, so any id
can always be coded.

Layout, little-endian: ``HEADER`` (magic, CRC-32 of all that follows up to the words);
``COUNTS`` (number of ids, number of different ids); the different ids and their order-0
frequencies (uint32 each); for each block its number of 16-bit words and the CRC-32 of
its ids as uint32 (uint32 each); the words.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

BLOCK = 1024
HEADER, COUNTS = struct.Struct("<4sI"), struct.Struct("<QI")
MAGIC = b"TIDB"

_SLOTS = 1024  # contexts that a block's tables tell apart, for each order
_COUNT_BITS, _TOTAL_BITS = 20, 24  # order-0 frequencies add up to 2^20, all shares to 16 times that
# Sixteenths of the probability that go to a context's prediction, by its recent hits.
_SHARES = np.array([0, 1, 3, 5, 6, 7, 7, 7], np.int32)
_TOP, _BOTTOM = np.uint64(1 << 48), np.uint64(1 << 32)
_WORD = np.uint64(16)
_SMALL_ID = 1 << 20  # up to here ids are counted in an array, without sorting
_STEPS = 32  # ids of each block whose shares the encoder works out at once


def _ranked(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different ids in order, the rank of every id among them, and how often each occurs."""
    if not len(ids) or ids.max() > _SMALL_ID:
        return np.unique(ids, return_inverse=True, return_counts=True)
    counts = np.bincount(ids)
    symbols = np.flatnonzero(counts)
    rank = np.zeros(len(counts), np.int32)
    rank[symbols] = np.arange(len(symbols))
    return symbols, rank[ids], counts[symbols]


def _frequencies(counts: np.ndarray) -> np.ndarray:
    """Scale ``counts`` to sum to 2^20 with none below 1."""
    free = (1 << _COUNT_BITS) - len(counts)
    scaled = 1 + (counts.astype(np.float64) * (free / counts.sum())).astype(np.int64)
    scaled[np.argmax(scaled)] += (1 << _COUNT_BITS) - scaled.sum()
    return scaled


def _choose(condition: np.ndarray, yes: np.ndarray, no: np.ndarray) -> np.ndarray:
    """``np.where`` for 32-bit integers, by masks: conditions that change at random slow down its branches."""
    return no ^ ((yes ^ no) & -condition.astype(np.int32))


def _contexts(ids: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Table slots of the contexts that end in ``ids``: first those of order 1, then of order 2."""
    mixed = ids.astype(np.uint32) * np.uint32(0x9E3779B1) + last.astype(np.uint32) * np.uint32(0x85EBCA6B)
    return np.stack([ids & (_SLOTS - 1), ((mixed >> np.uint32(7)) & np.uint32(_SLOTS - 1)).astype(np.int32)])


class _Followers:
    """What followed each context of every block, for both orders at once; ids are ranks in the chunk's id list.

    An entry holds the id that is expected next and, in its last three bits, its recent hits.
    """

    def __init__(self, blocks: int):
        self.base = np.arange(2 * blocks, dtype=np.int64).reshape(2, blocks) * _SLOTS
        self.table = np.zeros(2 * blocks * _SLOTS, np.int32)
        self.at = self.base
        self.entries = np.zeros((2, blocks), np.int32)

    def update(self, ids: np.ndarray, contexts: np.ndarray) -> None:
        """Learn that ``ids`` came next, and look up what is expected after ``contexts``."""
        hits = self.entries & 7
        wrong = _choose(hits > 2, self.entries - 2, (ids << 3) + 1)
        self.table[self.at] = _choose(self.entries >> 3 == ids, self.entries + (hits < 7), wrong)
        self.at = self.base + contexts
        self.entries = self.table.take(self.at)


def _shares(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ids that ``entries`` expect, the shares they get, and the sixteenths left to order 0."""
    sixteenths = _SHARES.take(entries & 7)
    return entries >> 3, sixteenths << _COUNT_BITS, 16 - sixteenths[0] - sixteenths[1]


def _narrow(low, size, start, width, move) -> None:
    """Narrow the range of every block to the share of its next id, then give out or take in
    16-bit words until each has enough precision again."""
    size >>= np.uint64(_TOTAL_BITS)
    low += size * start.astype(np.uint64)
    size *= width.astype(np.uint64)
    due = None  # all blocks at first, then those that have just moved
    while True:
        some_low, some_size = (low, size) if due is None else (low[due], size[due])
        settled = (some_low ^ (some_low + some_size)) < _TOP
        tight = (some_size < _BOTTOM) & ~settled
        found = np.flatnonzero(settled | tight)
        if not len(found):
            return
        if tight.any():
            cut = np.flatnonzero(tight) if due is None else due[tight]
            size[cut] = (~low[cut] + np.uint64(1)) & (_BOTTOM - np.uint64(1))
        due = found if due is None else due[found]
        move(due)
        low[due] <<= _WORD
        size[due] <<= _WORD


def encode_ids(ids: np.ndarray) -> bytes:
    """Compress a one-dimensional array of ids from 0 to 2^32 - 1 (at most 2^19 different ones)."""
    ids = np.ascontiguousarray(ids, "<u4")
    symbols, ranks, counts = _ranked(ids)
    tables = COUNTS.pack(len(ids), len(symbols))
    if not len(ids):
        return HEADER.pack(MAGIC, zlib.crc32(tables)) + tables
    if len(symbols) > 1 << (_COUNT_BITS - 1):
        raise ValueError("a chunk has too many different ids")
    frequency = _frequencies(counts)
    before = (np.cumsum(frequency) - frequency).astype(np.int32)
    frequency = frequency.astype(np.int32)
    blocks = -(-len(ids) // BLOCK)
    steps = np.zeros(blocks * BLOCK, np.int32)
    steps[: len(ids)] = ranks
    steps = np.ascontiguousarray(steps.reshape(blocks, BLOCK).T)[: min(len(ids), BLOCK)]

    followers = _Followers(blocks)
    low, size = np.zeros(blocks, np.uint64), np.full(blocks, 2**64 - 1, np.uint64)
    words, filled = np.zeros((blocks, 3 * BLOCK + 4), "<u2"), np.zeros(blocks, np.int64)

    def give(due):
        words[due, filled[due]] = low[due] >> np.uint64(48)
        filled[due] += 1

    last = np.zeros(blocks, np.int32)
    for at in range(0, len(steps), _STEPS):
        some = steps[at : at + _STEPS]
        contexts = _contexts(some, np.vstack([last, some[:-1]]))
        entries = np.empty((2, *some.shape), np.int32)
        for i, x in enumerate(some):
            entries[:, i] = followers.entries
            followers.update(x, contexts[:, i])
        last = some[-1]
        guess, share, rest = _shares(entries)
        start = rest * before.take(some) + (share * (guess < some)).sum(0, np.int32)
        width = rest * frequency.take(some) + (share * (guess == some)).sum(0, np.int32)
        for i in range(len(some)):
            _narrow(low, size, start[i], width[i], give)
    for _ in range(4):
        give(np.arange(blocks))
        low <<= _WORD
    sums = [zlib.crc32(ids[i : i + BLOCK]) for i in range(0, len(ids), BLOCK)]
    tables += b"".join(x.astype("<u4").tobytes() for x in (symbols, frequency, np.array([filled, sums]).T))
    coded = words[np.arange(words.shape[1]) < filled[:, None]].tobytes()
    return HEADER.pack(MAGIC, zlib.crc32(tables)) + tables + coded


def decode_ids(data: bytes) -> np.ndarray:
    """The ids that ``encode_ids`` compressed; raises ``ValueError`` if a block is damaged."""
    ids, damaged = recover_ids(data)
    if damaged:
        raise ValueError(f"damaged blocks in a chunk of token ids: {damaged}")
    return ids


def recover_ids(data: bytes) -> tuple[np.ndarray, list[int]]:
    """The ids of a chunk and the numbers of its damaged blocks, whose ids are not to be used.

    Raises ``ValueError`` if the tables are damaged, which all blocks need.
    """
    magic, checksum = HEADER.unpack_from(data)
    if magic != MAGIC:
        raise ValueError("not a chunk of token ids")
    n_ids, n_symbols = COUNTS.unpack_from(data, HEADER.size)
    blocks, at = -(-n_ids // BLOCK), HEADER.size + COUNTS.size
    if zlib.crc32(data[HEADER.size : at + 8 * (n_symbols + blocks)]) != checksum:
        raise ValueError("the tables of a chunk of token ids are damaged")
    if not n_ids:
        return np.empty(0, "<u4"), []
    symbols, frequency = np.frombuffer(data, "<u4", 2 * n_symbols, at).reshape(2, -1)
    at += 8 * n_symbols
    filled, sums = np.frombuffer(data, "<u4", 2 * blocks, at).reshape(-1, 2).astype(np.int64).T
    # Where a chunk has been cut short, blocks past the cut read zeros and fail their checksums.
    words = np.zeros(filled.sum() + 4, np.uint64)
    coded = data[at + 8 * blocks : at + 8 * blocks + 2 * int(filled.sum())]
    words[: len(coded) // 2] = np.frombuffer(coded, "<u2", len(coded) // 2)
    frequency = frequency.astype(np.int32)
    before = (np.cumsum(frequency) - frequency).astype(np.int32)
    of_count = np.repeat(np.arange(n_symbols, dtype=np.int32), frequency)

    followers, last = _Followers(blocks), np.zeros(blocks, np.int32)
    low, size = np.zeros(blocks, np.uint64), np.full(blocks, 2**64 - 1, np.uint64)
    code, place = np.zeros(blocks, np.uint64), np.cumsum(filled) - filled

    def take(due):
        code[due] = (code[due] << _WORD) | words[np.minimum(place[due], len(words) - 1)]
        place[due] += 1

    for _ in range(4):
        take(np.arange(blocks))
    steps = np.zeros((BLOCK, blocks), np.int32)
    for step in steps[: min(n_ids, BLOCK)]:
        value = np.minimum((code - low) // (size >> np.uint64(_TOTAL_BITS)), np.uint64((1 << _TOTAL_BITS) - 1)).astype(np.int32)
        guess, share, rest = _shares(followers.entries)
        other, other_share = guess[::-1], share[::-1]
        # Where the ranges of both guesses start and end.
        start = rest * before.take(guess) + other_share * (other < guess)
        end = start + rest * frequency.take(guess) + share + other_share * (other == guess)
        past = value >= end
        inside = (value >= start) & ~past
        moved = value - share[0] * past[0] - share[1] * past[1]
        x = of_count.take(moved // rest, mode="clip")
        x = _choose(inside[0], guess[0], _choose(inside[1], guess[1], x))
        step[:] = x

        below, equal = share * (guess < x), share * (guess == x)
        start = rest * before.take(x) + below[0] + below[1]
        width = rest * frequency.take(x) + equal[0] + equal[1]
        _narrow(low, size, start, width, take)
        followers.update(x, _contexts(x, last))
        last = x
    ids = symbols[steps.T.reshape(-1)[:n_ids]]
    found = [zlib.crc32(np.ascontiguousarray(ids[i : i + BLOCK])) for i in range(0, n_ids, BLOCK)]
    return ids, np.flatnonzero(np.array(found) != sums).tolist()
