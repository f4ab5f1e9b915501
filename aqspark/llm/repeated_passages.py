"""Removal of long byte strings that occur more than once in a corpus.

Every window of ``length`` bytes is a suffix cut to that length.  Sorting them
all by most-significant-digit passes would leave equal windows in one group;
here each pass deals groups out by the hash of a longer piece, and only groups
that still hold two members go on:

1. The piece with the smallest hash inside a window is its anchor.  Equal
   windows have equal anchors at equal distances, so the windows around an
   anchor are cut into parts at fixed distances from it.
2. The bytes common to all windows of a part are its core.  Parts with equal
   cores and equal surroundings are repeated as a whole; parts whose core is
   found nowhere else hold no repeated window.
3. Where cores agree and surroundings differ, the next pass cuts the parts
   into smaller ones, down to single windows.

Groups are only ever counted, with partial sums before each shuffle.
"""

from __future__ import annotations

import hashlib
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from aqspark.llm.text_arrays import SpanHasher, mix, text_chunks, with_columns
from aqspark.operators.sizing import bounded_broadcast
from aqspark.session import run_folder

PIECE = 16
#: Windows in a part, pass by pass; each size divides the one before.
PASSES = (128, 16, 1)
_POSITION_BITS = np.uint64(28)


def _parts(data: np.ndarray, offsets: np.ndarray, length: int):
    """Row, first window, number of windows, place of the first one in the
    part, and a key of anchor and distance, for every part of the first pass."""
    piece = min(PIECE, length)
    hasher = SpanHasher(data)
    windows, width = len(data) - length + 1, length - piece + 1
    if windows <= 0:
        return hasher, None
    at = np.arange(len(data) - piece + 1)
    hashes = hasher(at, at + piece)
    # The position in the low bits makes the leftmost of equal pieces win.
    ranked = np.full(-(-len(at) // width) * width, ~np.uint64(0))
    ranked[:len(at)] = (hashes >> _POSITION_BITS << _POSITION_BITS) | at.astype(np.uint64)
    blocks = ranked.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, 1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    least = np.minimum(behind[:windows], ahead[width - 1:width - 1 + windows])
    anchor = (least & ((np.uint64(1) << _POSITION_BITS) - np.uint64(1))).astype(np.int64)
    start = np.arange(windows)
    row = np.searchsorted(offsets, start, side="right") - 1
    inside = start + length <= offsets[row + 1]
    start, row, anchor = start[inside], row[inside], anchor[inside]
    size = PASSES[0]
    part = (anchor - start) // size
    new = np.ones(len(start), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (part[1:] != part[:-1]) | (row[1:] != row[:-1])
    first = np.flatnonzero(new)
    count = np.diff(np.append(first, len(start)))
    place = size - 1 - (anchor[first] - start[first]) % size
    return hasher, (row[first], start[first], count, place,
                    hashes[anchor[first]] * np.uint64(3) + part[first].astype(np.uint64))


COLUMNS = "core long, whole long, row_a long, row_b long, start long, n long, place long"


def _keyed(batch: pa.RecordBatch, at: int, hasher, offsets, length: int, size: int, found) -> pa.RecordBatch:
    """Rows of ``COLUMNS`` for parts of ``size`` windows."""
    row, start, count, place, key = found
    core = start - place + size - 1
    core_key = mix(hasher(core, np.maximum(start - place + length, core)) ^ key)
    whole = mix(hasher(start, start + count - 1 + length) ^ place.astype(np.uint64) ^ core_key)
    rows = pa.array(at + row)
    return pa.RecordBatch.from_arrays(
        [pa.array(core_key.view(np.int64)), pa.array(whole.view(np.int64)), batch.column(0).take(rows),
         batch.column(1).take(rows), pa.array(start - offsets[row]), pa.array(count), pa.array(place)],
        [c.split()[0] for c in COLUMNS.split(", ")])


def _first_pass(length: int):
    def run(batches):
        for batch in batches:
            for at, _, data, offsets in text_chunks(batch.column(2)):
                hasher, found = _parts(data, offsets, length)
                if found is not None and len(found[0]):
                    yield _keyed(batch, at, hasher, offsets, length, PASSES[0], found)

    return run


def _next_pass(length: int, size: int):
    """Cut the wanted parts (column 3) of each text into parts of ``size``."""
    def run(batches):
        for batch in batches:
            for at, to, data, offsets in text_chunks(batch.column(2)):
                found = []
                for row, parts in enumerate(batch.column(3).slice(at, to - at).to_pylist()):
                    for p in parts:
                        start, place, end = int(offsets[row]) + p["start"], p["place"], p["place"] + p["n"]
                        for cut in range(place // size, (end - 1) // size + 1):
                            first, last = max(place, cut * size), min(end, cut * size + size)
                            found.append((row, start + first - place, last - first, first % size, cut))
                if found:
                    found = np.array(found, np.int64).T
                    yield _keyed(batch, at, SpanHasher(data), offsets, length, size,
                                 (*found[:4], found[4].astype(np.uint64)))

    return run


def _byte_spans(length: int):
    """Join the runs of repeated windows of a text into spans of bytes."""
    def run(batches):
        for batch in batches:
            spans = []
            for runs in batch.column(2).to_pylist():
                own: list[dict[str, int]] = []
                for start, n in sorted((r["start"], r["n"]) for r in runs):
                    if own and start <= own[-1]["end"]:
                        own[-1]["end"] = max(own[-1]["end"], start + n - 1 + length)
                    else:
                        own.append({"start": start, "end": start + n - 1 + length})
                spans.append(own)
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(spans, kind)],
                                             ["_row_a", "_row_b", "_spans"])

    return run


#: Texts that are cut, and returned, at once.
CUT_ROWS = 512


def _cut(rest: list[str], text_at: int):
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def run(batches):
        for batch in (b.slice(at, CUT_ROWS) for b in batches for at in range(0, b.num_rows, CUT_ROWS)):
            out = []
            for text, spans in zip(batch.column(text_at), batch.column(batch.num_columns - 1), strict=True):
                data, spans, at, kept = (text.as_py() or "").encode(), spans.as_py() or [], 0, []
                for span in spans:
                    kept.append(data[at:span["start"]])
                    at = span["end"]
                kept = b"".join([*kept, data[at:]])
                out.append((len(data), len(data) - len(kept), spans, kept, hashlib.sha256(kept).hexdigest()))
            columns = [pa.array(c, t) for c, t in zip(zip(*out, strict=True), (pa.int64(), pa.int64(), kind, pa.binary(),
                                                                            pa.string()), strict=True)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in rest), *columns],
                                             [*rest, "n_bytes", "n_removed", "removed", "kept_bytes", "kept_sha256"])

    return run


def remove_repeated_passages(docs: DataFrame, length: int = 400, id_col: str = "doc_id",
                             text_col: str = "text", max_broadcast_runs: int = 2_000_000) -> DataFrame:
    """``docs`` with ``n_bytes``, ``n_removed``, ``removed`` (byte spans),
    ``kept_bytes`` and ``kept_sha256``.

    A byte goes if any ``length``-byte string over it also starts elsewhere in
    the corpus, the same text included.  All copies go, so identical texts of
    at least ``length`` bytes are removed whole.  A NULL text is an empty one.
    Columns of ``docs`` named like the result are replaced.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "repeated-passages")
    added = ["n_bytes", "n_removed", "removed", "kept_bytes", "kept_sha256"]
    rest = [c for c in docs.columns if c not in added]
    # The id and a hash of the text tell rows apart; equal rows count as copies.
    number = F.col(id_col) if docs.schema[id_col].dataType == LongType() else F.xxhash64(id_col)
    keyed = docs.select(*rest, F.coalesce(number, F.lit(-1)).alias("_row_a"), F.xxhash64(text_col).alias("_row_b"))
    texts = keyed.where(F.octet_length(text_col) >= length).select(
        F.col("_row_a").alias("row_a"), F.col("_row_b").alias("row_b"), F.col(text_col).alias("text"))

    pieces, repeated = texts.mapInArrow(_first_pass(length), COLUMNS), []
    where = F.struct("row_a", "row_b", "start", "n", "place")
    for turn, size in enumerate(PASSES):
        pieces.write.parquet(f"{folder}/parts-{turn}")
        pieces = spark.read.parquet(f"{folder}/parts-{turn}")
        (pieces.groupBy("whole").agg(F.min("core").alias("core"), F.count("*").alias("copies"),
                                     F.min(where).alias("at")).write.parquet(f"{folder}/groups-{turn}"))
        groups = spark.read.parquet(f"{folder}/groups-{turn}")
        repeated.append(pieces.select("whole", "row_a", "row_b", "start", "n")
                        .join(groups.where("copies > 1").select("whole"), "whole").drop("whole"))
        if size > 1:
            mixed = (groups.groupBy("core").agg(F.count("*").alias("kinds")).where("kinds > 1")
                     .select("core").checkpoint())
            wanted = (groups.join(bounded_broadcast(mixed), "core").groupBy("at.row_a", "at.row_b")
                      .agg(F.collect_list(F.struct("at.start", "at.n", "at.place")).alias("parts")))
            pieces = (_with_runs(texts, wanted, "parts", "inner", max_broadcast_runs)
                      .select("row_a", "row_b", "text", "parts").mapInArrow(_next_pass(length, PASSES[turn + 1]), COLUMNS))
    runs = (reduce(DataFrame.union, repeated).groupBy("row_a", "row_b")
            .agg(F.collect_set(F.struct("start", "n")).alias("runs"))
            .mapInArrow(_byte_spans(length), "_row_a long, _row_b long, _spans array<struct<start:long,end:long>>"))
    schema = with_columns(docs, rest, "n_bytes long, n_removed long, removed array<struct<start:long,end:long>>, "
                                      "kept_bytes binary, kept_sha256 string")
    return (_with_runs(keyed, runs, "_spans", "left", max_broadcast_runs).select(*rest, "_spans")
            .mapInArrow(_cut(rest, rest.index(text_col)), schema))


def _with_runs(texts: DataFrame, runs: DataFrame, column: str, how: str, most: int) -> DataFrame:
    """Join texts with a list for each; the lists go to every task only if
    they hold at most ``most`` entries together."""
    runs = runs.checkpoint()
    size = runs.agg(F.sum(F.size(column))).first()[0] or 0
    keys = [c for c in runs.columns if c != column]
    return texts.join(F.broadcast(runs) if size <= most else runs, keys, how)
