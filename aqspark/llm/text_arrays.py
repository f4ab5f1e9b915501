"""Vectorised text handling for Arrow batches inside tasks.

Texts are taken as UTF-8 bytes, a bounded number of bytes at a time (a single
longer text is taken whole), and words, spans and windows become NumPy arrays.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

#: Bytes of text whose arrays are held at once.
CHUNK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}

WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True

#: A-Z to a-z, every other byte unchanged.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32


def _power(kind: str, size: int) -> np.ndarray:
    """Powers of the hash base, or of its inverse modulo 2**64, from 0 up."""
    if len(_powers[kind]) < size:
        base = _BASE if kind == "up" else pow(_BASE, -1, 1 << 64)
        steps = np.full(max(size, CHUNK_BYTES + 1), base, np.uint64)
        steps[0] = 1
        _powers[kind] = np.multiply.accumulate(steps)
    return _powers[kind][:size]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


class SpanHasher:
    """64-bit hashes of any spans of a sequence, from one prefix sum."""

    def __init__(self, values: np.ndarray):
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum((values.astype(np.uint64) + np.uint64(1)) * _power("up", len(values)),
                  out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        shifted = (self.sums[ends] - self.sums[starts]) * _power("down", len(self.sums))[starts]
        return mix(shifted ^ ((ends - starts).astype(np.uint64) * np.uint64(_BASE)))


def text_chunks(column: pa.Array,
                max_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, row after the last, bytes, offsets) of runs of rows
    with at most ``max_bytes`` of text, or of one longer text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    at = 0
    while at < len(column):
        to = int(np.searchsorted(offsets, offsets[at] + max_bytes, side="right")) - 1
        to = min(max(to, at + 1), len(column))
        yield at, to, data[offsets[at]:offsets[to]], offsets[at:to + 1] - offsets[at]
        at = to


def words_of(is_word: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(starts, ends, first): byte spans of the runs of word bytes, which never
    cross rows, and for each row the index of its first word, plus the end."""
    inner = offsets[(offsets > 0) & (offsets < len(is_word))]
    edge = np.zeros(len(is_word) + 1, bool)
    edge[inner] = True
    edge[[0, -1]] = True
    before = np.concatenate(([False], is_word))
    after = np.concatenate((is_word, [False]))
    starts = np.flatnonzero(after & (~before | edge))
    ends = np.flatnonzero(before & (~after | edge))
    return starts, ends, np.searchsorted(starts, offsets)


def windows_of(first: np.ndarray, size: int) -> np.ndarray:
    """Indices of the words at which a window of ``size`` words begins."""
    counts = np.maximum(np.diff(first) - size + 1, 0)
    total = int(counts.sum())
    if not total:
        return np.zeros(0, np.int64)
    skipped = np.repeat(first[:-1] - np.concatenate(([0], np.cumsum(counts)[:-1])), counts)
    return np.arange(total) + skipped


def by_group(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Yield the rows of each run of equal keys, across batches."""
    held: list[pa.Table] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        columns = [table[k].to_numpy() for k in keys]
        change = np.zeros(batch.num_rows, bool)
        for c in columns:
            change[1:] |= c[1:] != c[:-1]
        bounds = [0, *np.flatnonzero(change).tolist(), batch.num_rows]
        if held and last != tuple(c[0] for c in columns):
            yield pa.concat_tables(held)
            held = []
        for a, b in zip(bounds[:-2], bounds[1:-1], strict=True):
            yield pa.concat_tables([*held, table.slice(a, b - a)])
            held = []
        held.append(table.slice(bounds[-2]))
        last = tuple(c[-1] for c in columns)
    if held:
        yield pa.concat_tables(held)


def with_columns(df: DataFrame, names: list[str], added: str) -> StructType:
    """The schema of ``names`` of ``df``, followed by the columns ``added``."""
    return StructType([*df.select(*names).schema.fields, *StructType.fromDDL(added).fields])


def map_groups(df: DataFrame, keys: list[str], order: list[str],
               function: Callable[[pa.Table], pa.RecordBatch | None], schema: str) -> DataFrame:
    """Apply ``function`` to the rows of each key, many keys per Arrow batch.

    Callers bound the rows of a key beforehand.
    """
    def run(batches):
        for group in by_group(batches, keys):
            out = function(group)
            if out is not None and out.num_rows:
                yield out

    return (df.repartition(*keys).sortWithinPartitions(*keys, *order)
            .mapInArrow(run, schema))
