"""Range asymmetric numeral system over token ids, computed on many lanes at once.

A block deals its symbols to interleaved lanes: symbol ``i`` belongs to lane
``i % lanes``. All lanes share one frequency table and one stream of 32-bit
words. The state of every lane is kept at regular steps (checkpoints), so a
reader can start at any of them instead of at the block's first symbol.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np

LOW = np.uint64(1 << 31)
WORD = np.uint64(32)
WORD_MASK = np.uint64((1 << 32) - 1)


@dataclass
class FrequencyTable:
    """Frequencies of the symbols 0..n-1 that add up to ``2**bits``; unused symbols have 0."""

    bits: int
    freq: np.ndarray

    def __post_init__(self) -> None:
        self.freq = np.asarray(self.freq, np.uint64)
        self.start = np.concatenate([[0], np.cumsum(self.freq)[:-1]]).astype(np.uint64)

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> FrequencyTable:
        """Scale counts to a power of two; every symbol that occurs keeps at least 1."""
        counts = np.asarray(counts, np.float64)
        used = np.flatnonzero(counts)
        bits = max(20, int(used.size * 4).bit_length())
        freq = np.zeros(counts.size, np.int64)
        freq[used] = np.maximum(1, np.floor(counts[used] * (2**bits / counts.sum())))
        # The rest goes to the most frequent symbols; so does what the minimum of 1 has taken too much.
        order = used[np.argsort(-freq[used], kind="stable")]
        rest = 2**bits - int(freq.sum())
        if rest > 0:
            freq[order[0]] += rest
        for s in order:
            if rest >= 0:
                break
            take = min(-rest, int(freq[s]) - 1)
            freq[s] -= take
            rest += take
        return cls(bits, freq)

    def symbols(self) -> np.ndarray:
        """The symbol of each slot."""
        return np.repeat(np.arange(self.freq.size, dtype=np.uint32), self.freq.astype(np.int64))


@dataclass
class Block:
    n: int
    lanes: int
    every: int  # steps from one checkpoint to the next
    words: np.ndarray  # uint32, in reading order
    offsets: np.ndarray  # per checkpoint: position in words
    states: np.ndarray  # per checkpoint: state of each lane
    crc32: int  # of the symbols as little-endian 32-bit integers


def encode(symbols: np.ndarray, table: FrequencyTable, lanes: int = 4096, every: int = 64) -> Block:
    n = len(symbols)
    lanes = max(1, min(lanes, n // 256))
    freq, start, bits = table.freq[symbols], table.start[symbols], np.uint64(table.bits)
    room = np.uint64(63 - table.bits)
    state, out, marks, written = np.full(lanes, LOW), [], [], 0
    for step in range(-(-n // lanes) - 1, -1, -1):
        at = slice(step * lanes, min(n, (step + 1) * lanes))
        f = freq[at]
        x = state[: f.size]
        full = x >= (f << room)
        words = (x[full] & WORD_MASK).astype("<u4")
        x[full] >>= WORD
        out.append(words)
        written += words.size
        q = x // f
        x[:] = (q << bits) + (x - q * f) + start[at]
        if step % every == 0:
            marks.append((written, state.copy()))
    marks.reverse()
    return Block(
        n, lanes, every,
        np.concatenate(out[::-1]) if out else np.empty(0, "<u4"),
        np.array([written - w for w, _ in marks], np.int64),
        np.array([s for _, s in marks], np.uint64).reshape(len(marks), lanes),
        zlib.crc32(np.ascontiguousarray(symbols, "<u4")),
    )


def decode(block: Block, table: FrequencyTable, slots: np.ndarray, first: int = 0, last: int | None = None) -> np.ndarray:
    """The symbols from checkpoint ``first`` up to checkpoint ``last`` (default: the end).

    A whole block is checked against its checksum; a part, against the states
    of the checkpoint that it reaches.
    """
    last = len(block.offsets) if last is None else last
    if first >= last:
        return np.empty(0, np.uint32)
    bits, mask = np.uint64(table.bits), np.uint64((1 << table.bits) - 1)
    state, at = block.states[first].copy(), int(block.offsets[first])
    begin, end = first * block.every * block.lanes, min(block.n, last * block.every * block.lanes)
    out = np.empty(end - begin, np.uint32)
    for a in range(begin, end, block.lanes):
        x = state[: min(end, a + block.lanes) - a]
        slot = x & mask
        s = slots[slot]
        out[a - begin : a - begin + x.size] = s
        x[:] = table.freq[s] * (x >> bits) + slot - table.start[s]
        low = np.flatnonzero(x < LOW)
        x[low] = (x[low] << WORD) | block.words[at : at + low.size]
        at += low.size
    reached = block.states[last] if last < len(block.offsets) else np.full(block.lanes, LOW)
    if not np.array_equal(state, reached) or (end - begin == block.n and zlib.crc32(out.astype("<u4")) != block.crc32):
        raise ValueError("the block is damaged: its checksum differs")
    return out
