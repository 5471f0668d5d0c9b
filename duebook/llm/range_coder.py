"""A context-mixing range coder for token ids.

Ids are coded in blocks.  Each block starts from an empty memory, so it can be
read without any other block.  Three models predict the next id: the ids seen
last after the same two ids and after the same one (orders 2 and 1), which adapt
with every id, and the frequencies that all blocks are given (order 0).  Orders 2
and 1 share the coding range with order 0 in proportion to how often each is right
in the block; the block begins with these shares, one for each level of trust in a
remembered id.

The blocks of a batch are coded side by side, one numpy lane for each, which
gives the same bytes as coding them one by one.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np

BLOCK_IDS = 4096
LANES = 1024
_LEAST_IDS = 512  # in a block, if there are as many: each starts with an empty memory
_SLOTS = 1024
_TRUST_BITS = 3
_TRUST = 1 << _TRUST_BITS  # levels of trust in a remembered id
_STEPS = 64  # which are worked out together where that does not depend on their order
# The shares of the range that a block can give to a remembered id, in 2048ths of that of order 0.
_SHARES = np.array([(8 + k % 8) << k // 8 for k in range(104)], dtype=np.uint64)
_32 = np.uint64(32)
_0 = np.uint64(0)


def block_size(n: int) -> int:
    """How many ids to put into each block of ``n`` ids, so that all lanes are in use to the end."""
    rounds = max(round(n / (BLOCK_IDS * LANES)), 1)
    return max(-(-n // (rounds * LANES)), _LEAST_IDS)


def _sizes(frequencies: int | np.ndarray) -> np.ndarray:
    """How much of the range order 0 gives to each id."""
    return np.ones(frequencies, dtype=np.uint64) if np.isscalar(frequencies) else frequencies.astype(np.uint64)


def _spans(lengths: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Steps that are taken together, and how many lanes still have ids in them; ``lengths`` are in descending order."""
    ends = np.unique(lengths[lengths > 0]).tolist()
    for first, end in zip([0, *ends], ends, strict=False):
        n = int(np.count_nonzero(lengths >= end))
        for at in range(first, end, _STEPS):
            yield at, min(at + _STEPS, end), n


class _Memory:
    """The ids that orders 1 and 2 remember in every lane.  Arrays with two rows hold orders 1 and 2."""

    def __init__(self, lanes: int, ids: int):
        mixed = np.arange(ids) * 2654435761
        self.one, self.two = mixed >> 7 & (_SLOTS - 1), mixed >> 19 & (_SLOTS - 1)
        self.rows = np.arange(2 * lanes).reshape(2, lanes) * _SLOTS
        # Each slot holds the id seen last and, in its lowest bits, the level of trust in it.
        self.remembered = np.zeros(2 * lanes * _SLOTS, dtype=np.int32)
        self.slot = self.rows.copy()
        self.last = np.zeros(lanes, dtype=np.int64)

    def recall(self, n: int) -> np.ndarray:
        """What the first ``n`` lanes remember."""
        self.found = self.remembered.take(self.slot[:, :n])
        return self.found

    def learn(self, ids: np.ndarray) -> None:
        n = len(ids)
        found, new = self.found, (ids << _TRUST_BITS).astype(np.int32)
        most = found | (_TRUST - 1)
        hit = most == new + np.int32(_TRUST - 1)
        self.remembered[self.slot[:, :n]] = np.where(hit, np.minimum(found + np.int32(1), most), new)
        one = self.one.take(ids)
        np.add(self.rows[0, :n], one, out=self.slot[0, :n])
        np.add(self.rows[1, :n], self.two.take(ids) ^ self.last[:n], out=self.slot[1, :n])
        self.last[:n] = one


def _guesses(ids: np.ndarray, lengths: np.ndarray, n_ids: int) -> tuple[np.ndarray, np.ndarray]:
    """For each step and lane, which order is right and the trust in both (in one number); and the shares that fit each lane."""
    memory = _Memory(len(lengths), n_ids)
    seen = np.zeros(ids.shape, dtype=np.uint8)
    times = np.zeros(len(lengths) * 256, dtype=np.int64)
    for at, end, n in _spans(lengths):
        found = np.empty((end - at, 2, n), dtype=np.int32)
        for step in range(at, end):
            found[step - at] = memory.recall(n)
            memory.learn(ids[step, :n])
        trust = found & (_TRUST - 1)
        hit = found >> _TRUST_BITS == ids[at:end, None, :n]
        right = np.where(hit[:, 1], 2, hit[:, 0])
        now = (trust[:, 1] << _TRUST_BITS | trust[:, 0]) << 2 | right
        seen[at:end, :n] = now
        times[: n * 256] += np.bincount((now + np.arange(n) * 256).ravel(), minlength=n * 256)
    times = times.reshape(-1, _TRUST, _TRUST, 4)
    one, two = times.sum(axis=1), times.sum(axis=2)
    odds = np.stack([(one[..., 1] + 0.05) / (one[..., 0] + 0.5), (two[..., 2] + 0.05) / (two[..., 0] + 0.5)])
    return seen, np.minimum(np.searchsorted(_SHARES, odds * 2048), len(_SHARES) - 1).astype(np.uint8)


def _ranges(shares: np.ndarray, total: np.uint64) -> np.ndarray:
    """The parts of the range that shares stand for, by order, lane and level of trust."""
    return np.maximum(_SHARES[shares] * total >> np.uint64(11), np.uint64(1)).ravel()


def encode_blocks(blocks: list[np.ndarray], frequencies: int | np.ndarray) -> list[bytes]:
    """Each block's ids as bytes.

    ``frequencies`` tells how often each id is expected, at least once and 2**26 times in all; a number of ids means
    that all are alike.
    """
    sizes = _sizes(frequencies)
    starts, total0 = np.cumsum(sizes) - sizes, sizes.sum()
    order = sorted(range(len(blocks)), key=lambda k: -len(blocks[k]))
    coded: list[bytes] = [b""] * len(blocks)
    for first in range(0, len(order), LANES):
        lanes = order[first : first + LANES]
        lengths = np.array([len(blocks[k]) for k in lanes])
        steps = int(lengths.max(initial=0))
        ids = np.zeros((len(lanes), steps), dtype=np.int32)
        for lane, k in enumerate(lanes):
            ids[lane, : lengths[lane]] = blocks[k]
        ids = np.ascontiguousarray(ids.T)
        seen, shares = _guesses(ids, lengths, len(sizes))
        ranges = _ranges(shares, total0)
        rows = np.arange(2 * len(lanes)).reshape(2, -1) * _TRUST
        # Where each lane's next word goes; the first is never written.
        words = np.zeros(len(lanes) * (steps + 3), dtype="<u4")
        begin = np.arange(len(lanes)) * (steps + 3)
        place = begin + 1
        low = np.zeros(len(lanes), dtype=np.uint64)
        width = np.full(len(lanes), 2**64 - 1, dtype=np.uint64)
        for at, end, n in _spans(lengths):
            now, right = seen[at:end, :n], seen[at:end, :n] & 3
            one = ranges.take(rows[0, :n] + (now >> 2 & (_TRUST - 1)))
            two = ranges.take(rows[1, :n] + (now >> 5))
            both = one + two
            start = np.where(right == 2, _0, np.where(right == 1, two, starts.take(ids[at:end, :n]) + both))
            size = np.where(right == 2, two, np.where(right == 1, one, sizes.take(ids[at:end, :n])))
            both += total0
            low_n, width_n, place_n = low[:n], width[:n], place[:n]
            for step in range(end - at):
                width_n //= both[step]
                start[step] *= width_n
                low_n += start[step]
                width_n *= size[step]
                over = np.flatnonzero(low_n < start[step])
                if len(over):
                    carried = place_n[over] - 1
                    while len(carried):
                        words[carried] += np.uint32(1)
                        carried = carried[words[carried] == 0] - 1
                out = np.flatnonzero(width_n >> _32 == 0)
                if len(out):
                    lows, at_word = low_n[out], place_n[out]
                    words[at_word] = lows >> _32
                    place_n[out] = at_word + 1
                    low_n[out] = lows << _32
                    width_n[out] <<= _32
        for shift in (_32, _0):
            words[place] = low >> shift & np.uint64(2**32 - 1)
            place += 1
        for lane, k in enumerate(lanes):
            coded[k] = shares[:, lane].tobytes() + words[begin[lane] + 1 : place[lane]].tobytes()
    return coded


def decode_blocks(coded: list[bytes], lengths: list[int], frequencies: int | np.ndarray) -> list[np.ndarray]:
    """The ids of blocks that ``encode_blocks`` coded with the same ``frequencies``, given how many each holds."""
    sizes = _sizes(frequencies)
    starts, total0 = np.cumsum(sizes) - sizes, sizes.sum()
    placed = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes.astype(np.int64))
    order = sorted(range(len(coded)), key=lambda k: -lengths[k])
    blocks: list[np.ndarray] = [np.zeros(0, dtype="<u4")] * len(coded)
    for first in range(0, len(order), LANES):
        lanes = order[first : first + LANES]
        counts = np.array([lengths[k] for k in lanes])
        # Words past the end of a block are never used, but may be read.
        words = np.frombuffer(b"".join([coded[k][2 * _TRUST :] for k in lanes]) + bytes(8), dtype="<u4").astype(np.uint64)
        sent = np.array([len(coded[k]) // 4 - _TRUST // 2 for k in lanes])
        place = np.cumsum(sent) - sent
        shares = np.stack([np.frombuffer(coded[k][: 2 * _TRUST], dtype=np.uint8).reshape(2, _TRUST) for k in lanes], axis=1)
        ranges = _ranges(shares, total0)
        rows = np.arange(2 * len(lanes), dtype=np.int64).reshape(2, -1) * _TRUST
        code = words[place] << _32 | words[place + 1]
        place += 2
        width = np.full(len(lanes), 2**64 - 1, dtype=np.uint64)
        memory = _Memory(len(lanes), len(sizes))
        ids = np.zeros((int(counts.max(initial=0)), len(lanes)), dtype="<u4")
        for at, end, n in _spans(counts):
            code_n, width_n, place_n, rows_n = code[:n], width[:n], place[:n], rows[:, :n]
            for step in range(at, end):
                found = memory.recall(n)
                one, two = ranges.take((found & (_TRUST - 1)) + rows_n)
                guess1, guess2 = found >> _TRUST_BITS
                both = one + two
                width_n //= both + total0
                value = code_n // width_n
                is1, is2 = value < both, value < two
                # Where a remembered id is right, the difference wraps around and is not used.
                now = placed.take((value - both).view(np.int64), mode="clip")
                start, size = starts.take(now), sizes.take(now)
                start += both
                np.copyto(now, guess1, where=is1)
                np.copyto(start, two, where=is1)
                np.copyto(size, one, where=is1)
                np.copyto(now, guess2, where=is2)
                np.copyto(start, _0, where=is2)
                np.copyto(size, two, where=is2)
                start *= width_n
                code_n -= start
                width_n *= size
                out = np.flatnonzero(width_n >> _32 == 0)
                if len(out):
                    at_word = place_n[out]
                    code_n[out] = code_n[out] << _32 | words.take(at_word, mode="clip")
                    place_n[out] = at_word + 1
                    width_n[out] <<= _32
                ids[step, :n] = now
                memory.learn(now)
        ids = np.ascontiguousarray(ids.T)
        for lane, k in enumerate(lanes):
            blocks[k] = ids[lane, : lengths[k]]
    return blocks


def checksum(ids: np.ndarray) -> int:
    """CRC-32 of the ids as little-endian unsigned 32-bit integers."""
    return zlib.crc32(np.ascontiguousarray(ids, dtype="<u4").tobytes())
