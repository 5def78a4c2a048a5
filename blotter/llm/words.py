"""Words and n-grams of Arrow text columns as 64-bit hashes, computed for whole batches in numpy.

A word is a run of bytes other than space, tab, newline, vertical tab, form feed and carriage
return. UTF-8 never uses those bytes inside a character, so splitting bytes equals splitting text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Text handled at once; numpy needs about 40 bytes of memory for each byte of text.
PIECE_BYTES = 1 << 20
_MIX = np.uint64(0xBF58476D1CE4E5B9)
_STEP = 0x9E3779B97F4A7C15


class Words(NamedTuple):
    """Words of a run of documents; document i owns words[offsets[i]:offsets[i + 1]]."""

    first: int
    offsets: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * _MIX
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _byte_codes() -> np.ndarray:
    return mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_STEP))


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2**64."""
    inverse = pow(_STEP, -1, 1 << 64)
    steps = np.ones((2, size + 1), np.uint64)
    steps[:, 1:] = np.array([[_STEP], [inverse]], np.uint64)
    return tuple(np.cumprod(steps, axis=1, dtype=np.uint64))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offset of each text; a null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if offsets else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def words(column: pa.Array, lower: bool = False, shape: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]] | None = None) -> Iterator[Words]:
    """Split and hash the texts of a column, in pieces of about PIECE_BYTES; lower: fold A-Z first.

    shape gets the bytes of a piece and gives the bytes to use in their place, and where to cut words further.
    """
    data, offsets = text_bytes(column)
    tables = _byte_codes(), *_powers(max(PIECE_BYTES, int(np.diff(offsets).max(initial=0))))
    first = 0
    while first < len(offsets) - 1:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + PIECE_BYTES, "right")) - 1)
        piece = data[offsets[first] : offsets[last]]
        if lower:
            piece = np.where((piece >= 65) & (piece <= 90), piece + np.uint8(32), piece)
        piece, cuts = shape(piece) if shape else (piece, None)
        yield _split(first, piece, offsets[first : last + 1] - offsets[first], *tables, cuts)
        first = last


def _split(first: int, data: np.ndarray, offsets: np.ndarray, codes: np.ndarray, up: np.ndarray, down: np.ndarray, cuts: np.ndarray | None) -> Words:
    solid = np.ones(len(data) + 2, bool)
    solid[1:-1] = (data != 32) & ((data < 9) | (data > 13))
    solid[[0, -1]] = False
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    if cuts is not None:
        edge[cuts] = True
    inside = solid[1:-1]
    starts = np.flatnonzero(inside & (edge[:-1] | ~solid[:-2]))
    ends = np.flatnonzero(inside & (edge[1:] | ~solid[2:])) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(codes[data] * up[: len(data)], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * down[starts])
    return Words(first, np.searchsorted(starts, offsets), hashes, starts, ends, data)


def ngrams(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of the size words from each position on; windows may cross into the next document."""
    count = max(0, len(hashes) - size + 1)
    total = np.full(count, size, np.uint64)
    for at in range(size):
        total = total * np.uint64(_STEP) + hashes[at : at + count]
    return mix(total)


def owners(offsets: np.ndarray) -> np.ndarray:
    """For each word, the index of its document."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def shingles(piece: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(document index, hash) of each document's distinct n-grams, sorted by both.

    A document with fewer words than size has its whole sequence as its one n-gram; one without
    words has none.
    """
    counts = np.diff(piece.offsets)
    owner = owners(piece.offsets)
    grams = ngrams(piece.hashes, size)
    whole = np.arange(len(grams)) + size <= piece.offsets[owner[: len(grams)] + 1]
    docs, values = [owner[: len(grams)][whole]], [grams[whole]]
    for length in range(1, size):
        short = np.flatnonzero(counts == length)
        if len(short):
            docs.append(short)
            values.append(ngrams(piece.hashes, length)[piece.offsets[short]])
    doc, value = np.concatenate(docs), np.concatenate(values)
    if size > 1:
        order = np.argsort(doc, kind="stable")
        doc, value = doc[order], value[order]
    edges = np.searchsorted(doc, np.arange(len(counts) + 1))
    for start, end in zip(edges[:-1], edges[1:]):
        value[start:end].sort()
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (value[1:] != value[:-1])
    return doc[new], value[new]
