"""Adaptive context-mixing range coder for token ids, run over many blocks at once.

Every block starts from the same empty model, so blocks decode independently.
Two memories propose the next id: the one that last followed the same two ids
(order 2) and the one that last followed the same id (order 1). How often each
was right at its present confidence gives its weight. An id that neither
proposes is coded by order 0: its length in bits by learnt frequencies, then its
bits. Step ``t`` codes the ``t``-th id of all blocks with array operations; the
blocks are sorted by length, so the ones still running are a prefix.
"""

from __future__ import annotations

import numpy as np

SLOTS = 2048  # memory cells of each context order in a block
TOP_CONFIDENCE = 3
ID_BITS = 20  # ids below 2**20
TOTAL_BITS = 16  # a distribution's parts sum to 2**16
RATE = 4  # each coded symbol moves its distribution by 1/16
LOW_32 = np.uint64(0xFFFFFFFF)
WORD = np.uint64(16)
ID_MASK = np.uint32((1 << ID_BITS) - 1)


def _targets(symbols: int) -> np.ndarray:
    """Cumulative distributions that give a symbol all but the least share of the others."""
    edge, symbol = np.arange(symbols + 1), np.arange(symbols)[:, None]
    return np.where(edge <= symbol, edge, (1 << TOTAL_BITS) - symbols + edge).astype(np.int32)


def _even(symbols: int) -> np.ndarray:
    return (np.arange(symbols + 1) * (1 << TOTAL_BITS) // symbols).astype(np.int32)


CHOICES, LENGTHS = _targets(3), _targets(ID_BITS + 1)


class _Model:
    def __init__(self, blocks: int):
        self.base = np.arange(blocks, dtype=np.int64) * SLOTS
        self.state_base = np.arange(blocks, dtype=np.int64) * 32
        self.pairs, self.singles = (np.zeros(blocks * SLOTS, np.uint32) for _ in range(2))
        self.choices = np.tile(_even(3), (blocks * 32, 1))
        self.lengths = np.tile(_even(ID_BITS + 1), (blocks, 1))
        self.last, self.before = (np.zeros(blocks, np.uint32) for _ in range(2))

    def propose(self, n: int) -> np.ndarray:
        """The distributions over: order 2 is right, order 1 is right, neither."""
        last, before = self.last[:n], self.before[:n]
        self.single_at = self.base[:n] + ((last * np.uint32(0x9E3779B1)) >> np.uint32(21))
        self.pair_at = self.base[:n] + ((last * np.uint32(0x85EBCA6B) + before * np.uint32(0x9E3779B1)) >> np.uint32(21))
        self.single_cell, self.pair_cell = self.singles[self.single_at], self.pairs[self.pair_at]
        self.single, self.pair = self.single_cell & ID_MASK, self.pair_cell & ID_MASK
        state = (self.pair_cell >> np.uint32(ID_BITS)) * 8 + (self.single_cell >> np.uint32(ID_BITS)) * 2
        self.state = self.state_base[:n] + state + (self.single == self.pair)
        return self.choices[self.state]

    def learn(self, n: int, ids: np.ndarray, choice: np.ndarray, shares: np.ndarray) -> None:
        self.choices[self.state] = shares + ((CHOICES[choice] - shares) >> RATE)
        one = np.uint32(1 << ID_BITS)
        for memory, at, cell, guess in ((self.pairs, self.pair_at, self.pair_cell, self.pair),
                                        (self.singles, self.single_at, self.single_cell, self.single)):
            right = guess == ids
            sure = cell >= one
            full = cell >= TOP_CONFIDENCE * one
            memory[at] = np.where(right, np.where(full, cell, cell + one), np.where(sure, cell - one, ids))
        self.before[:n] = self.last[:n]
        self.last[:n] = ids


def _by_length(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The blocks from long to short, and how many of them are running at each step."""
    order = np.argsort(-sizes, kind="stable")
    steps = np.arange(sizes.max(initial=0))
    return order, np.searchsorted(-sizes[order], -steps, "left")


def encode_blocks(blocks: list[np.ndarray]) -> list[bytes]:
    """Code each block of ids. All ids must be below 2**20."""
    if not blocks:
        return []
    sizes = np.array([len(b) for b in blocks])
    order, running = _by_length(sizes)
    ids = np.zeros((len(running), len(blocks)), np.uint32)
    for column, block in enumerate(order.tolist()):
        ids[: sizes[block], column] = blocks[block]
    model = _Model(len(blocks))
    low, span = np.zeros(len(blocks), np.uint64), np.full(len(blocks), 1 << 48, np.uint64)
    out, filled = np.zeros((len(running) + 512, len(blocks)), np.uint32), np.zeros(len(blocks), np.int64)

    def emit(lanes: np.ndarray) -> None:
        value = low[lanes]
        out[filled[lanes], lanes] = value >> np.uint64(32)
        low[lanes] = (value & LOW_32) << WORD
        filled[lanes] += 1

    def code(lanes: np.ndarray | slice, start: np.ndarray, size: np.ndarray | int, bits: np.ndarray | int) -> None:
        part = span[lanes] >> np.asarray(bits, np.uint64)
        low[lanes] += part * start.astype(np.uint64)
        rest = part * np.asarray(size, np.uint64)
        narrow = np.flatnonzero(rest < np.uint64(1 << 32))
        rest[narrow] <<= WORD
        span[lanes] = rest
        emit(narrow if isinstance(lanes, slice) else lanes[narrow])

    for step, n in enumerate(running.tolist()):
        if step % 64 == 0 and filled.max() + 512 > len(out):
            out = np.concatenate((out, np.zeros_like(out)))
        now = ids[step, :n]
        shares = model.propose(n)
        choice = np.where(now == model.pair, 0, np.where(now == model.single, 1, 2))
        row = np.arange(n)
        start = shares[row, choice]
        code(slice(0, n), start, shares[row, choice + 1] - start, TOTAL_BITS)
        lanes = np.flatnonzero(choice == 2)
        if len(lanes):
            new = now[lanes]
            length = np.frexp(new.astype(np.float64))[1]
            edges, row = model.lengths[lanes], np.arange(len(lanes))
            start = edges[row, length]
            code(lanes, start, edges[row, length + 1] - start, TOTAL_BITS)
            model.lengths[lanes] = edges + ((LENGTHS[length] - edges) >> RATE)
            bits = np.maximum(length - 1, 0)
            high = bits > 12  # two steps keep a step's share of the span above 2**-16
            code(lanes, np.where(high, (new >> np.uint32(12)) & ((1 << np.maximum(bits - 12, 0)) - 1), 0), 1, np.maximum(bits - 12, 0))
            low_bits = np.minimum(bits, 12)
            code(lanes, new & ((1 << low_bits) - 1), 1, low_bits)
        model.learn(n, now, choice, shares)
    for _ in range(3):
        emit(np.arange(len(blocks)))
    for at in range(filled.max() - 1, 0, -1):
        out[at - 1] += out[at] >> np.uint32(16)
    words = out.T.astype("<u2")
    coded: list[bytes] = [b""] * len(blocks)
    for column, block in enumerate(order.tolist()):
        coded[block] = words[column, : filled[column]].tobytes()
    return coded


def decode_blocks(coded: list[bytes], sizes: list[int]) -> list[np.ndarray]:
    """The ids of each block, from its bytes and its number of ids."""
    if not coded:
        return []
    sizes = np.array(sizes)
    order, running = _by_length(sizes)
    parts = [np.frombuffer(coded[i], "<u2") for i in order.tolist()]
    words = np.concatenate([*parts, np.zeros(8, np.uint16)]).astype(np.uint64)
    at = np.concatenate(([0], np.cumsum([len(p) for p in parts])[:-1]))
    last_word = len(words) - 1
    model = _Model(len(coded))
    ids = np.zeros((len(running), len(coded)), np.uint32)
    span, value = np.full(len(coded), 1 << 48, np.uint64), np.zeros(len(coded), np.uint64)
    for _ in range(3):
        value = (value << WORD) | words[at]
        at = at + 1

    def shift(lanes: np.ndarray | slice, start: np.ndarray, size: np.ndarray | int, part: np.ndarray) -> None:
        left = value[lanes] - part * start.astype(np.uint64)
        rest = part * np.asarray(size, np.uint64)
        narrow = np.flatnonzero(rest < np.uint64(1 << 32))
        own = narrow if isinstance(lanes, slice) else lanes[narrow]
        rest[narrow] <<= WORD
        left[narrow] = (left[narrow] << WORD) | words[np.minimum(at[own], last_word)]
        at[own] += 1
        span[lanes], value[lanes] = rest, left

    def bits_of(lanes: np.ndarray, bits: np.ndarray) -> np.ndarray:
        part = span[lanes] >> bits.astype(np.uint64)
        found = np.minimum(value[lanes] // part, (1 << bits).astype(np.uint64) - np.uint64(1))
        shift(lanes, found, 1, part)
        return found.astype(np.uint32)

    def symbol(lanes: np.ndarray | slice, edges: np.ndarray) -> np.ndarray:
        part = span[lanes] >> np.uint64(TOTAL_BITS)
        place = np.minimum(value[lanes] // part, np.uint64((1 << TOTAL_BITS) - 1)).astype(np.int32)
        found = (edges[:, 1:-1] <= place[:, None]).sum(1)
        row = np.arange(len(found))
        start = edges[row, found]
        shift(lanes, start, edges[row, found + 1] - start, part)
        return found

    for step, n in enumerate(running.tolist()):
        shares = model.propose(n)
        choice = symbol(slice(0, n), shares)
        now = np.where(choice == 0, model.pair, model.single)
        lanes = np.flatnonzero(choice == 2)
        if len(lanes):
            edges = model.lengths[lanes]
            length = symbol(lanes, edges)
            model.lengths[lanes] = edges + ((LENGTHS[length] - edges) >> RATE)
            bits = np.maximum(length - 1, 0)
            high = bits_of(lanes, np.maximum(bits - 12, 0))
            lower = bits_of(lanes, np.minimum(bits, 12))
            now[lanes] = np.where(length > 0, (1 << bits) | (high << np.minimum(bits, 12)) | lower, 0)
        ids[step, :n] = now
        model.learn(n, now, choice, shares)
    found: list = [None] * len(coded)
    for column, block in enumerate(order.tolist()):
        found[block] = ids[: sizes[block], column].copy()
    return found
