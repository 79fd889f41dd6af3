"""Range coder for token ids, mixing predictions of order 0 to 2.

Ids are cut into blocks, each coded on its own from a fresh state and protected
by a checksum. Before each id, order 2 and order 1 predict the id that last
followed the same two ids or the same one, and order 0 gives every id its share
of the segment. The three are mixed with weights that follow how often the
predictions have come true in the block, and the id's part of the mixed
distribution narrows the range. numpy takes one step in all blocks at once.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

MAGIC = b"IDRC"
HEADER = struct.Struct("<4sQIIIIB")
PARTS = 6  # bits of the weights' sum
ONCE, TWICE = 10, 12  # bits of the tables of followers of one and of two ids
WORD = np.uint64(32)
FULL = np.uint64(0xFFFFFFFF)
LONGEST, SHORTEST, BLOCKS = 4096, 512, 1024


def shares(counts: np.ndarray) -> tuple[np.ndarray, int]:
    """Counts scaled to a sum of 2**bits, none below 1."""
    bits = max(18, int(len(counts)).bit_length() + 2)
    scaled = np.maximum(1, (counts * ((1 << bits) / counts.sum())).astype(np.int64))
    spare = (1 << bits) - int(scaled.sum())
    if spare < 0:
        over = np.argsort(-scaled, kind="stable")
        cut = np.minimum(scaled[over] - 1, np.maximum(0, -spare - (np.cumsum(scaled[over] - 1) - (scaled[over] - 1))))
        scaled[over] -= cut
    else:
        scaled[np.argmax(scaled)] += spare
    return scaled, bits


class Model:
    """Predictions and weights of all blocks, and the mixed distribution's parts."""

    def __init__(self, blocks: int, scaled: np.ndarray, bits: int):
        self.bits = bits
        self.share = scaled.astype(np.int64)
        self.below = np.cumsum(self.share) - self.share
        self.tables = [np.zeros(blocks << size, np.uint32) for size in (ONCE, TWICE)]
        self.bases = [np.arange(blocks) << size for size in (ONCE, TWICE)]
        self.hits = [np.zeros(blocks, np.int64), np.zeros(blocks, np.int64)]
        self.last = np.zeros(blocks, np.int64)
        self.look(np.zeros(blocks, np.int64))

    def look(self, new: np.ndarray) -> None:
        """Predict what follows ``new``, the places of the blocks' latest ids."""
        mixed = new * 0x9E3779B1 & 0xFFFFFFFF
        pair = (mixed ^ self.last) * 0x2C2B2AE35 & 0xFFFFFFFF
        keys = mixed >> 32 - ONCE, pair >> 32 - TWICE
        self.at = [base + key for base, key in zip(self.bases, keys, strict=True)]
        self.next = [table.take(at).astype(np.int64) for table, at in zip(self.tables, self.at, strict=True)]
        self.weights = [self.hits[0] >> 12, self.hits[1] >> 11]
        self.rest = (1 << PARTS) - self.weights[0] - self.weights[1]
        self.last = mixed >> 7

    def learn(self, ids: np.ndarray) -> None:
        for table, at, guess, hits in zip(self.tables, self.at, self.next, self.hits, strict=True):
            table[at] = ids
            hits += ((guess == ids) * 65535 - hits) >> 5
        self.look(ids)

    def interval(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and width of the ids' parts, out of 2**(bits + PARTS)."""
        start, width = self.rest * self.below.take(ids), self.rest * self.share.take(ids)
        for weight, guess in zip(self.weights, self.next, strict=True):
            start += (weight * (guess < ids)) << self.bits
            width += (weight * (guess == ids)) << self.bits
        return start.view(np.uint64), width.view(np.uint64)

    def find(self, value: np.ndarray, owner: np.ndarray) -> np.ndarray:
        """The ids whose parts hold ``value``; ``owner`` names the id of each share."""
        (one, two), (a, b) = self.next, self.weights
        low, high = np.minimum(one, two), np.maximum(one, two)
        first = np.where(one > two, b, a) << self.bits
        for guess, extra in ((low, first), (high, (a + b << self.bits) - first)):
            # A guess adds its weight to the id's part: take it off above, and
            # inside the part keep to its beginning.
            start = self.rest * self.below.take(guess)
            end = start + self.rest * self.share.take(guess) + extra
            value = np.where(value >= end, value - extra, np.minimum(value, start))
        return owner.take(value // self.rest)


def narrow(low: np.ndarray, span: np.ndarray) -> np.ndarray:
    """Blocks whose range has become so small that a word must leave it; a range
    across two words is cut to the first."""
    small = span <= FULL
    across = small & (low >> WORD != (low + (span - np.uint64(1))) >> WORD)
    span[across] = np.uint64(1 << 32) - (low[across] & FULL)
    return small


def encode_segment(doc_ids: np.ndarray, sizes: np.ndarray, ids: np.ndarray) -> bytes:
    """Pack documents (id and number of token ids) with all their token ids."""
    steps = int(min(max(1, len(ids)), max(SHORTEST, min(LONGEST, len(ids) // BLOCKS))))
    blocks = -(-len(ids) // steps)
    symbols, places, counts = np.unique(ids, return_inverse=True, return_counts=True)
    scaled, bits = shares(counts) if len(ids) else (counts, 18)
    padded = np.concatenate([places, np.full(blocks * steps - len(ids), places[-1] if len(ids) else 0)])
    table = np.ascontiguousarray(padded.reshape(blocks, steps).T)
    words = np.zeros((blocks, steps + 2), np.uint32)
    count = np.zeros(blocks, np.int64)
    if blocks:
        model, rows = Model(blocks, scaled, bits), np.arange(blocks)
        low, span = np.zeros(blocks, np.uint64), np.full(blocks, 2**64 - 1, np.uint64)
        for row in table:
            start, width = model.interval(row)
            unit = span >> np.uint64(bits + PARTS)
            low += unit * start
            span = unit * width
            small = np.flatnonzero(narrow(low, span))
            words[small, count[small]] = low[small] >> WORD
            count[small] += 1
            low[small] <<= WORD
            span[small] <<= WORD
            model.learn(row)
        for part in (low >> WORD, low & FULL):
            words[rows, count] = part
            count += 1
    sums = [zlib.crc32(ids[i * steps : (i + 1) * steps].astype("<u4").tobytes()) for i in range(blocks)]
    arrays = [(doc_ids, "<i8"), (sizes, "<u8"), (symbols, "<u4"), (scaled, "<u4"), (count, "<u4"), (sums, "<u4")]
    head = zlib.compress(b"".join(np.asarray(a).astype(kind).tobytes() for a, kind in arrays))
    body = b"".join(words[i, : count[i]].astype("<u4").tobytes() for i in range(blocks))
    return HEADER.pack(MAGIC, len(ids), len(doc_ids), len(symbols), steps, len(head), bits) + len(body).to_bytes(8, "little") + head + body


def decode_segment(data: bytes, at: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """(doc ids, sizes, token ids, end) of the segment at ``at``; damage raises."""
    magic, total, documents, known, steps, size, bits = HEADER.unpack_from(data, at)
    at += HEADER.size
    end = at + 8 + size + int.from_bytes(data[at : at + 8], "little")
    if magic != MAGIC or end > len(data):
        raise ValueError("not a whole segment of token ids")
    head, body = zlib.decompress(data[at + 8 : at + 8 + size]), np.frombuffer(data[at + 8 + size : end], "<u4")
    blocks, arrays, place = -(-total // steps), [], 0
    for length, kind in ((documents, "<i8"), (documents, "<u8"), (known, "<u4"), (known, "<u4"), (blocks, "<u4"), (blocks, "<u4")):
        arrays.append(np.frombuffer(head, kind, length, place))
        place += arrays[-1].nbytes
    doc_ids, sizes, symbols, scaled, count, sums = arrays
    out = np.zeros((steps, blocks), np.int64)
    if blocks:
        model = Model(blocks, scaled.astype(np.int64), bits)
        owner = np.repeat(np.arange(known), scaled)
        body = np.concatenate([body, np.zeros(2, np.uint32)]).astype(np.uint64)
        take = np.cumsum(count, dtype=np.int64) - count
        code = body[take] << WORD | body[take + 1]
        take += 2
        low, span = np.zeros(blocks, np.uint64), np.full(blocks, 2**64 - 1, np.uint64)
        most = np.uint64((1 << bits + PARTS) - 1)
        for step in range(steps):
            unit = span >> np.uint64(bits + PARTS)
            row = model.find(np.minimum((code - low) // unit, most).view(np.int64), owner)
            start, width = model.interval(row)
            low += unit * start
            span = unit * width
            small = np.flatnonzero(narrow(low, span))
            code[small] = code[small] << WORD | body[np.minimum(take[small], len(body) - 1)]
            take[small] += 1
            low[small] <<= WORD
            span[small] <<= WORD
            model.learn(row)
            out[step] = row
    ids = symbols[out.T.reshape(-1)[:total]] if total else np.zeros(0, np.uint32)
    for i, expected in enumerate(sums):
        if zlib.crc32(ids[i * steps : (i + 1) * steps].tobytes()) != expected:
            raise ValueError(f"block {i} of a segment differs from its checksum")
    return doc_ids, sizes, ids, end
