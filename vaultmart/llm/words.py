"""Words and shingles of whole Arrow text columns as 64-bit hashes, computed with numpy on the raw bytes.

Texts stay in their Arrow buffers: no Python string is made per word.  A
column is handled in slices of about a megabyte; a longer text is a slice of
its own.  NULL texts count as empty.  Ragged results are kept as one flat array
plus offsets: the values of text i are ``values[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
#: Values that are hashed together, so that they stay in the processor's cache.
_CACHED = 1 << 14
_ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that every output bit depends on every input bit."""
    x = np.array(x, np.uint64, order="C")
    flat = x.reshape(-1)
    scratch = np.empty(min(len(flat), _CACHED), np.uint64)
    for start in range(0, len(flat), _CACHED):
        own = flat[start : start + _CACHED]
        _scramble(own, scratch[: len(own)])
    return x


def _scramble(x: np.ndarray, scratch: np.ndarray) -> None:
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1)):
        x ^= np.right_shift(x, np.uint64(shift), out=scratch)
        if factor > 1:
            x *= np.uint64(factor)


def seeds(n: int, stream: int) -> np.ndarray:
    """``n`` fixed pseudo-random 64-bit values; ``stream`` names the set."""
    first = np.uint64((stream << 32) % 2**64)
    return mix((np.arange(1, n + 1, dtype=np.uint64) + first) * _ODD)


def _byte_table(separators: str) -> np.ndarray:
    table = np.ones(256, bool)
    table[[ord(c) for c in separators]] = False
    return table


#: Bytes that belong to words split at ASCII white space only.
SPACED = _byte_table(" \t\n\v\f\r")
#: Bytes of words made of digits, ASCII letters and everything beyond ASCII.
ALNUM = np.zeros(256, bool)
ALNUM[0x30:0x3A] = ALNUM[0x41:0x5B] = ALNUM[0x61:0x7B] = ALNUM[0x80:] = True

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32
_BYTE_VALUES = seeds(256, 1)[_LOWER]
_STEP = int(seeds(1, 2)[0]) | 1
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n-1 of an odd number modulo 2**64, and their inverses."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, SLICE_BYTES + 1)
        tables = []
        for base in (_STEP, pow(_STEP, -1, 2**64)):
            steps = np.full(size, np.uint64(base))
            steps[0] = 1
            tables.append(np.cumprod(steps, dtype=np.uint64))
        if size > 8 * SLICE_BYTES:  # too long to keep
            return tables[0], tables[1]
        _powers = tables[0], tables[1]
    return _powers


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the bytes of each span, A-Z taken as a-z; equal spans have equal hashes."""
    power, inverse = _power_tables(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * power[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64)) if len(starts) else np.zeros(0, np.uint64)


def byte_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, offsets from 0) of runs of rows holding about ``limit`` bytes."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    rows = len(column)
    if not rows:
        return
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + rows + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < rows:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def word_spans(data: np.ndarray, offsets: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of each word, and the word offsets of the texts; no word crosses two texts."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    inside = table[data]
    before, after = np.empty_like(inside), np.empty_like(inside)
    before[0] = after[-1] = False
    before[1:], after[:-1] = inside[:-1], inside[1:]
    before[offsets[offsets < len(data)]] = False
    after[offsets[offsets > 0] - 1] = False
    starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(column: pa.Array, table: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, word hashes, word offsets of the rows) for each slice of the column."""
    for first, end, data, offsets in byte_slices(column):
        starts, ends, words = word_spans(data, offsets, table)
        yield first, end, span_hashes(data, starts, ends), words


def hash_words(words: list[str]) -> np.ndarray:
    """Hashes of single words, equal to those that ``word_hashes`` gives them inside a text."""
    data = np.frombuffer("".join(words).encode(), np.uint8)
    ends = np.cumsum([len(w.encode()) for w in words], dtype=np.int64)
    return span_hashes(data, np.concatenate([[0], ends[:-1]]).astype(np.int64), ends) if words else np.zeros(0, np.uint64)


def sequence_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of ``width`` consecutive values."""
    n = len(values) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total, factors = np.empty(n, np.uint64), seeds(width, 3) | np.uint64(1)
    scratch = np.empty(min(n, _CACHED), np.uint64)
    for start in range(0, n, _CACHED):
        own = total[start : start + _CACHED]
        np.multiply(values[start : start + len(own)], factors[0], out=own)
        for i in range(1, width):
            own += np.multiply(values[start + i : start + i + len(own)], factors[i], out=scratch[: len(own)])
        _scramble(own, scratch[: len(own)])
    return total


def shingle_sets(hashes: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``width``-word shingles of each text, sorted by hash, with their offsets.

    A text with fewer words has one shingle, its whole word sequence; a text
    without words has none.
    """
    runs = sequence_hashes(hashes, width)
    out, sizes = [], np.zeros(len(offsets), np.int64)
    for i, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)):
        if b - a >= width:
            own = np.sort(runs[a : b - width + 1])
            if len(own) > 1:
                own = own[np.concatenate([[True], own[1:] != own[:-1]])]
        elif b > a:
            own = sequence_hashes(hashes[a:b], b - a) ^ np.uint64(b - a)
        else:
            continue
        out.append(own)
        sizes[i + 1] = len(own)
    return (np.concatenate(out) if out else np.zeros(0, np.uint64)), np.cumsum(sizes)
