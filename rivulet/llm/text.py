"""Vectorised reading of words from Arrow text columns.

Spark hands text to Python tasks in Arrow batches.  The functions here find
and hash the words of a whole batch with array operations on its UTF-8
buffer, so no per-word Python object is made.  A word is a maximal run of
word bytes; which bytes those are, and how they are folded before hashing,
is given by an ``Alphabet``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; bounds the memory of the array operations.
PIECE_BYTES = 1 << 19

SPACES = b"\t\n\x0b\x0c\r "


@dataclass(frozen=True)
class Alphabet:
    """``inside``: for each byte, whether it belongs to a word.
    ``folded``: the byte that stands for it when words are compared."""

    inside: np.ndarray
    folded: np.ndarray


def alphabet(separators: bytes = SPACES, lower: bool = False) -> Alphabet:
    """Words are runs of bytes other than ``separators``; with ``lower``, the
    letters A-Z count as a-z."""
    inside = np.ones(256, bool)
    inside[list(separators)] = False
    folded = np.arange(256, dtype=np.uint8)
    if lower:
        folded[65:91] += 32
    return Alphabet(inside, folded)


#: Words as white space parts them, unchanged.
SPACED = alphabet()
#: The same with A-Z lower-cased.
SPACED_LOWER = alphabet(lower=True)
#: Runs of a-z, 0-9 and characters beyond ASCII, after lower-casing A-Z.
ALPHANUMERIC = alphabet(bytes(b for b in range(128) if not chr(b).isalnum()), lower=True)


@dataclass
class Words:
    """The words of several texts, one after another.  ``first[i]`` is the
    index of text i's first word; ``first[-1]`` the number of words.
    ``start`` and ``end`` are byte positions in ``data``."""

    hashes: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    data: np.ndarray
    offsets: np.ndarray


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (in place)."""
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_byte_keys = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_place = np.uint64(0xD6E8FEB86659FD93)


def powers(base: np.uint64, n: int) -> np.ndarray:
    """base^0 .. base^(n-1), modulo 2^64."""
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_places = powers(_place, 64)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and each text's bounds in them; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, bounds, data = column.buffers()
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(bounds, np.int64 if wide else np.int32)[
        column.offset:column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


def words(column: pa.Array, letters: Alphabet) -> Words:
    """Find and hash every word of every text in ``column``."""
    global _places
    data, offsets = utf8(column)
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = letters.inside[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    ends = ~inside
    ends[1:] &= inside[:-1]
    ends[:1] = False
    bounds = offsets[:-1]
    begins[bounds] = inside[bounds]
    later = bounds[bounds > 0]
    ends[later] = inside[later - 1]
    if len(data) and inside[len(data) - 1]:
        ends[len(data)] = True
    start, end = np.flatnonzero(begins), np.flatnonzero(ends)
    length = end - start
    if len(start):
        longest = int(length.max())
        if longest > len(_places):
            _places = powers(_place, 2 * longest)
        at = np.flatnonzero(inside)
        hashes = _byte_keys[letters.folded[data[at]]]
        places = np.arange(len(at)) - np.repeat(np.cumsum(length) - length, length)
        hashes *= _places[places]
        hashes = mixed(np.add.reduceat(hashes, np.cumsum(length) - length))
    else:
        hashes = np.zeros(0, np.uint64)
    return Words(hashes, start, end, np.searchsorted(start, offsets), data, offsets)


def runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every ``length`` consecutive words: entry i covers words
    i .. i+length-1.  Runs may cross texts; callers mask those."""
    n = max(0, len(hashes) - length + 1)
    out = np.zeros(n, np.uint64)
    for k in range(length):
        out *= _place
        out += hashes[k:k + n]
    return mixed(out)


class Known:
    """A set of hashes that arrays are tested against."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = np.sort(hashes)
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self.hashes >> np.uint64(44)] = True

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        out = self.maybe[hashes >> np.uint64(44)]
        at = np.flatnonzero(out)
        if len(at):
            place = np.minimum(np.searchsorted(self.hashes, hashes[at]), len(self.hashes) - 1)
            out[at] = self.hashes[place] == hashes[at]
        return out


def pieces(batches: Iterator[pa.RecordBatch], text: str = "text", size: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``size`` bytes of text, or one row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        offsets = utf8(batch.column(text))[1]
        at = 0
        while at < batch.num_rows:
            to = int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1
            to = min(max(to, at + 1), batch.num_rows)
            yield batch.slice(at, to - at)
            at = to
    pa.default_memory_pool().release_unused()


def with_field(batches: Iterator[pa.RecordBatch], struct: str, field: str) -> Iterator[pa.RecordBatch]:
    """Add a field of a struct column as column ``text``, without a copy, so
    Spark needs to send it only once."""
    for batch in batches:
        yield batch.append_column("text", pc.struct_field(batch[struct], [field]))


def whole_groups(batches: Iterator[pa.RecordBatch], key: str = "key") -> Iterator[pa.Table]:
    """Regroup batches of rows sorted by ``key`` so that none parts a key."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        values = batch[key].to_numpy(zero_copy_only=False)
        last = int(np.searchsorted(values, values[-1]))  # where the last key starts
        if last or held and held[-1][key][-1].as_py() != values[0]:
            yield pa.Table.from_batches([*held, batch.slice(0, last)])
            held = []
        held.append(batch.slice(last))
    if held:
        yield pa.Table.from_batches(held)


def binary(rows: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """A binary column whose entry i holds ``rows[bounds[i]:bounds[i + 1]]``."""
    rows = np.ascontiguousarray(rows)
    width = rows.itemsize * (rows.shape[1] if rows.ndim > 1 else 1)
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [
        None, pa.py_buffer((np.asarray(bounds) * width).astype(np.int32)), pa.py_buffer(rows)])
