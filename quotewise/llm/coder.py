"""Compressed files of token ids: an adaptive range coder with mixed contexts.

Ids are coded in blocks of :data:`BLOCK_IDS`. Every block starts from an empty
model and carries the CRC-32 of its ids, so it can be read and checked alone.
Before each id, three predictions are made: what followed the last two ids,
what followed the last one, and the id most frequent of late. How often each
was right so far decides how the range is divided between them and an escape,
whose part of the range all ids share evenly. Wrong or right, the model learns the
same way when it writes and when it reads.

Blocks do not depend on each other, so many are coded side by side, one array
element each. The last block is filled up with zeros, which are not given back.
"""

from __future__ import annotations

import zlib

import numpy as np

BLOCK_IDS = 2048
_SLOTS = 2048
_TOTAL = 1 << 16
#: The most of it that the guesses share.
_GUESSED = _TOTAL - 2048
#: After so many ids the range is shared out anew.
_STRETCH = 16
_U = np.uint64
_HALF, _WORD = _U(32), _U(16)
_HIGH, _LOW = _U(1 << 48), _U(1 << 32)


class _Predictor:
    """The models of many blocks, and their guesses for the next id of each."""

    def __init__(self, blocks: int) -> None:
        self.lane = np.arange(blocks) * _SLOTS
        self.one, self.two = np.zeros(blocks * _SLOTS, np.uint16), np.zeros(blocks * _SLOTS, np.uint16)
        self.often, self.votes = np.zeros(blocks, np.uint16), np.zeros(blocks, np.int16)
        self.mixed, self.seen = np.zeros(blocks, np.int64), 0
        self.right, self.trust = np.zeros((3, blocks), np.int64), np.full((3, blocks), _GUESSED // 16)
        self.guess = self.often, self.often, self.often
        self.divide()

    def divide(self) -> None:
        """Share the range out anew, by how often each guess was the first right one."""
        self.trust += (self.right * (_GUESSED // _STRETCH) - self.trust) >> 2
        self.right[:] = 0
        ends = np.cumsum(self.trust + 1, axis=0)  # no guess is left without a share
        self.ends, self.rest = ends.astype(_U) << _WORD, (_TOTAL - ends[2]).astype(_U)
        self.sizes = (self.trust + 1).astype(_U) << _WORD

    def part(self, ids: np.ndarray, hits: tuple[np.ndarray, ...]) -> tuple[np.ndarray, np.ndarray]:
        """Where the ids' parts of the range begin, and their sizes, in 2**32nds."""
        begin, size = self.rest * ids + self.ends[2], self.rest
        for hit, start, share in zip(hits[::-1], (self.ends[1], self.ends[0], _U(0)), self.sizes[::-1]):
            begin, size = np.where(hit, start, begin), np.where(hit, share, size)
        return begin, size

    def learn(self, ids: np.ndarray, hits: tuple[np.ndarray, ...]) -> None:
        longest, shorter, often = hits
        self.right[0] += longest
        self.right[1] += shorter > longest
        self.right[2] += often > (longest | shorter)
        self.seen += 1
        if self.seen % _STRETCH == 0:
            self.divide()
        if self.seen > 1:
            self.one[self.at1] = self.two[self.at2] = ids
        self.votes += (self.often == ids) * np.int16(2) - np.int16(1)
        self.often = np.where(self.votes < 0, ids, self.often)
        np.abs(self.votes, out=self.votes)
        name = ids * np.int64(40503)
        self.at1 = (name >> 4 & _SLOTS - 1) + self.lane
        self.at2 = (name + self.mixed >> 3 & _SLOTS - 1) + self.lane
        self.mixed = ids * np.int64(60493)
        self.guess = self.two.take(self.at2), self.one.take(self.at1), self.often


def encode_blocks(ids: np.ndarray) -> list[tuple[int, int, bytes]]:
    """``(number of ids, CRC-32, code)`` of each block of the ids (below 65536)."""
    if not len(ids):
        return []
    n = -(-len(ids) // BLOCK_IDS)
    grid = np.zeros(n * BLOCK_IDS, np.uint16)
    grid[: len(ids)] = ids
    grid = grid.reshape(n, BLOCK_IDS).T.copy()
    low, width = np.zeros(n, _U), np.full(n, 0xFFFFFFFFFFFFFFFF, _U)
    # 16 bits an element, and room for what is carried over from the next one.
    code = np.zeros((n, 2 * BLOCK_IDS + 8), np.uint32)
    begins = np.arange(n) * code.shape[1]
    flat, place = code.reshape(-1), begins.copy()
    model = _Predictor(n)
    for name in grid[: len(ids)]:
        hits = tuple(guess == name for guess in model.guess)
        begin, size = model.part(name, hits)
        width >>= _HALF
        begin *= width
        low += begin
        over = np.flatnonzero(low < begin)
        flat[place[over] - 1] += 1
        width *= size
        words = (width < _HIGH).astype(np.int64) + (width < _LOW)
        flat[place] = low >> _U(48)
        flat[place + 1] = low >> _HALF & _U(0xFFFF)
        place += words
        shift = (words << 4).astype(_U)
        low <<= shift
        width <<= shift
        model.learn(name, hits)
    for k in range(4):
        flat[place + k] = low >> _U(48 - 16 * k) & _U(0xFFFF)
    over = np.flatnonzero(flat > 0xFFFF)
    while len(over):
        flat[over] -= 1 << 16
        over -= 1
        flat[over] += 1
        over = over[flat[over] > 0xFFFF]
    used = place - begins + 4
    code = code[:, : used.max()].astype(">u2")
    raw = ids.astype("<u4")
    return [
        (len(part := raw[i * BLOCK_IDS : (i + 1) * BLOCK_IDS]), zlib.crc32(part.tobytes()), code[i, :end].tobytes())
        for i, end in enumerate(used.tolist())
    ]


def decode_blocks(blocks: list[tuple[int, int, bytes]]) -> np.ndarray:
    """The ids of the blocks, each checked against its CRC-32."""
    n = len(blocks)
    if not n:
        return np.zeros(0, np.uint32)
    words = np.zeros((n, max(len(b[2]) for b in blocks) // 2 + 6), np.uint32)
    for i, (_, _, raw) in enumerate(blocks):
        words[i, : len(raw) // 2] = np.frombuffer(raw, ">u2")
    pairs = words[:, :-1] << 16 | words[:, 1:]  # at each place the next 32 bits
    value = pairs[:, 0].astype(_U) << _HALF | pairs[:, 2]
    width, place = np.full(n, 0xFFFFFFFFFFFFFFFF, _U), np.arange(n) * pairs.shape[1] + 4
    model = _Predictor(n)
    out = np.zeros((max(b[0] for b in blocks), n), np.uint16)
    for step in range(len(out)):
        width >>= _HALF
        at = np.minimum(value // width, _LOW - _U(1)).astype(np.int64)
        # Both are below 2**32, so the quotient of doubles is exact once its fraction is cut off.
        name = ((at - model.ends[2].view(np.int64)) / model.rest).astype(np.int64).astype(np.uint16)
        hits = tuple(at < end.view(np.int64) for end in model.ends)
        for hit, guess in zip(hits[::-1], model.guess[::-1]):
            name = np.where(hit, guess, name)
        begin, size = model.part(name, hits)
        value -= begin * width
        width *= size
        words = (width < _HIGH).astype(np.int64) + (width < _LOW)
        shift = (words << 4).astype(_U)
        value = value << shift | pairs.take(place, mode="clip").astype(_U) >> (_HALF - shift)
        place += words
        width <<= shift
        out[step] = name
        model.learn(name, hits)
    ids = out.T.astype("<u4")
    for i, (size, crc, _) in enumerate(blocks):
        if zlib.crc32(ids[i, :size].tobytes()) != crc:
            raise ValueError(f"block {i} is damaged: its checksum differs")
    return np.concatenate([ids[i, :size] for i, (size, _, _) in enumerate(blocks)])
