"""Range asymmetric numeral system with one static frequency table, for blocks of symbols.

A block interleaves many independent coder states ("lanes"): symbol ``i``
belongs to lane ``i % lanes``, so numpy codes one symbol of every lane at a
time.  At regular steps the block keeps all lane states and the place in its
word stream.  Any such checkpoint can start decoding, so parts of a block can
be read alone or in parallel.
"""

from __future__ import annotations

import dataclasses
import zlib

import numpy as np

LOW = np.uint64(1 << 31)
WORD = np.uint64(32)


@dataclasses.dataclass
class Table:
    """Symbols and their frequencies, which sum to ``2 ** bits``."""

    symbols: np.ndarray
    frequencies: np.ndarray

    def __post_init__(self):
        self.bits = int(self.frequencies.sum()).bit_length() - 1
        self.starts = np.cumsum(self.frequencies) - self.frequencies
        self.slots = None
        self.lookup = np.zeros(int(self.symbols.max()) + 1, np.uint32)
        self.lookup[self.symbols] = np.arange(len(self.symbols))

    def ranks(self, ids: np.ndarray) -> np.ndarray:
        return self.lookup[ids]

    def slot_ranks(self) -> np.ndarray:
        if self.slots is None:
            self.slots = np.repeat(np.arange(len(self.symbols), dtype=np.uint32), self.frequencies.astype(np.int64))
        return self.slots


def table(symbols: np.ndarray, counts: np.ndarray) -> Table:
    """Scale counts to a power of two with at least 1 for every symbol that occurs."""
    order = np.argsort(symbols)
    symbols, counts = symbols[order].astype(np.uint32), counts[order].astype(np.float64)
    total = 1 << max(16, len(symbols).bit_length() + 4)
    scaled = np.maximum(1, np.floor(counts / counts.sum() * total)).astype(np.int64)
    surplus = int(scaled.sum()) - total
    if surplus <= 0:
        scaled[np.argmax(scaled)] -= surplus
    else:
        largest = np.argsort(-scaled, kind="stable")
        spare = (scaled[largest] - 1) // 2
        taken = np.diff(np.minimum(np.cumsum(spare), surplus), prepend=0)
        scaled[largest] -= taken
    return Table(symbols, scaled.astype(np.uint64))


@dataclasses.dataclass
class Block:
    """An encoded block: its word stream, its checkpoints and the checksum of its symbols."""

    size: int
    lanes: int
    every: int
    words: bytes
    places: list[int]
    states: bytes
    crc32: int


def encode(ids: np.ndarray, shared: Table, lanes: int = 2048, every: int = 256) -> Block:
    """Encode symbols; each must occur in the shared table."""
    lanes = max(1, min(lanes, len(ids) // 64))
    ranks = shared.ranks(ids)
    frequency, start = shared.frequencies[ranks], shared.starts[ranks]
    bits, limit = np.uint64(shared.bits), np.uint64(63 - shared.bits)
    steps = -(-len(ids) // lanes)
    state, stream, sizes, kept = np.full(lanes, LOW), [], np.zeros(steps + 1, np.int64), []
    for step in range(steps - 1, -1, -1):
        f, c = frequency[step * lanes:(step + 1) * lanes], start[step * lanes:(step + 1) * lanes]
        x = state[:len(f)]
        full = x >= (f << limit)
        stream.append(x[full].astype(np.uint32))
        sizes[step + 1] = len(stream[-1])
        x = np.where(full, x >> WORD, x)
        quotient = x // f
        state[:len(f)] = (quotient << bits) + (x - quotient * f) + c
        if step % every == 0:
            kept.append(state.copy())
    places = np.cumsum(sizes)[:steps:every]
    return Block(len(ids), lanes, every, b"".join(x.astype("<u4").tobytes() for x in reversed(stream)),
                 places.tolist(), b"".join(x.astype("<u8").tobytes() for x in reversed(kept)),
                 zlib.crc32(ids.astype("<u4").tobytes()))


def decode_part(block: Block, shared: Table, part: int) -> np.ndarray:
    """The symbols between checkpoint ``part`` and the next one."""
    lanes, bits = block.lanes, np.uint64(shared.bits)
    first = part * block.every * lanes
    size = min(block.size - first, block.every * lanes)
    words = np.frombuffer(block.words, "<u4")
    state = np.frombuffer(block.states, "<u8", lanes, part * lanes * 8).copy()
    place, mask, slots = block.places[part], np.uint64((1 << shared.bits) - 1), shared.slot_ranks()
    ranks = np.empty(size, np.uint32)
    for begin in range(0, size, lanes):
        x = state[:min(lanes, size - begin)]
        slot = x & mask
        rank = slots[slot]
        ranks[begin:begin + len(x)] = rank
        x = shared.frequencies[rank] * (x >> bits) + slot - shared.starts[rank]
        low = np.flatnonzero(x < LOW)
        x[low] = (x[low] << WORD) | words[place:place + len(low)]
        place += len(low)
        state[:len(x)] = x
    return shared.symbols[ranks]


def decode(block: Block, shared: Table) -> np.ndarray:
    """All symbols of a block; raises ValueError if they don't match the checksum."""
    parts = [decode_part(block, shared, part) for part in range(len(block.places))]
    ids = np.concatenate(parts) if parts else np.zeros(0, np.uint32)
    if zlib.crc32(ids.astype("<u4").tobytes()) != block.crc32:
        raise ValueError("a token block doesn't match its checksum")
    return ids
