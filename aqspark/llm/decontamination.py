"""Benchmark decontamination: Wu-Manber search for many word sequences at once.

Test items are cut into windows of words.  While a text is read, a table of
word pairs tells how far the search may jump without passing the end of any
window; only where it says zero are the windows ending in that pair compared,
word by word.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aqspark.llm.text_arrays import LOWER, SpanHasher, mix, text_chunks, with_columns, words_of

WORD = np.zeros(256, bool)
WORD[48:58] = WORD[97:123] = WORD[128:] = True

#: Text of test items that one search holds in memory; more items are sought
#: in several searches, one after the other.
MAX_ITEM_BYTES = 16 << 20

PASSAGES = "array<struct<item_id:string,first_word:long,n_words:long>>"


@dataclass(frozen=True)
class Items:
    """Words of all test items in one line: bytes, spans, codes, and the item of
    each word."""

    raw: bytes
    starts: np.ndarray
    ends: np.ndarray
    codes: np.ndarray
    item: np.ndarray
    names: list[str | None]


class WuManber:
    """Search for the windows of ``length`` words that begin at the words
    ``begins`` of the test items."""

    def __init__(self, length: int, items: Items, begins: np.ndarray):
        self.length, self.block, self.items = length, min(2, length), items
        keys = self.keys(items.codes)
        # Four slots or more for each block keep most of them free.
        self.bits = max(18, int(len(begins) * (length - self.block + 1)).bit_length() + 2)
        self.shift = np.full(1 << self.bits, length - self.block + 1, np.uint8)
        for at in range(self.block - 1, length):
            np.minimum.at(self.shift, self._slot(keys[begins + at]), length - 1 - at)
        last = keys[begins + length - 1]
        order = np.argsort(last, kind="stable")
        self.last, self.begins = last[order], begins[order]

    def keys(self, codes: np.ndarray) -> np.ndarray:
        """A key of the block of words that ends at each position."""
        if self.block == 1:
            return codes
        before = np.concatenate((codes[:1], codes[:-1]))
        return mix(before * np.uint64(3) + codes)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys >> np.uint64(64 - self.bits)).astype(np.int64)

    def _equal(self, begin: int, start: int, word) -> bool:
        raw, starts, ends = self.items.raw, self.items.starts, self.items.ends
        return all(word(start + i) == raw[starts[begin + i]:ends[begin + i]] for i in range(self.length))

    def search(self, codes: np.ndarray, word) -> list[tuple[int, set[str]]]:
        """(position, items) of every occurrence; ``word(i)`` gives word i."""
        keys = self.keys(codes)
        jumps, at, found = self.shift[self._slot(keys)], self.length - 1, []
        # Where another block shares the slot, one step is always safe.
        stops = np.flatnonzero(jumps == 0)
        first, after = (np.searchsorted(self.last, keys[stops], side) for side in ("left", "right"))
        jumps[stops[first == after]] = 1
        buckets = dict(zip(stops.tolist(), zip(first.tolist(), after.tolist(), strict=True), strict=True))
        jump = jumps.tobytes()
        while at < len(jump):
            step = jump[at]
            if step:
                at += step
                continue
            start = at - self.length + 1
            names = {self.items.names[self.items.item[b]] for b in self.begins[slice(*buckets[at])]
                     if self._equal(b, start, word)}
            if names:
                found.append((start, names))
            at += 1
        return found


def _matchers(rows: list[tuple[str | None, str | None]], window: int) -> list[WuManber]:
    """A search for each length that windows have."""
    texts = [(text or "").encode() for _, text in rows]
    data = LOWER[np.frombuffer(b"".join(texts), np.uint8)]
    starts, ends, first = words_of(WORD[data], np.cumsum([0, *map(len, texts)]))
    counts = np.diff(first)
    items = Items(data.tobytes(), starts, ends, SpanHasher(data)(starts, ends), np.repeat(np.arange(len(rows)), counts),
                  [name for name, _ in rows])
    # Words left in the item from each word on.
    left = np.repeat(first[1:], counts) - np.arange(len(starts))
    size = np.minimum(np.repeat(counts, counts), window)
    return [WuManber(int(n), items, np.flatnonzero((size == n) & (left >= n))) for n in np.unique(size)]


def _search(held: Broadcast, rest: list[str], text_col: str):
    def run(batches):
        matchers = held.value
        for batch in batches:
            totals, hits, passages = [], [], []
            earlier = batch.column("passages").to_pylist()
            for at, to, data, offsets in text_chunks(batch.column(text_col)):
                data = LOWER[data]
                starts, ends, first = words_of(WORD[data], offsets)
                codes, raw = SpanHasher(data)(starts, ends), data.tobytes()
                word = lambda i, raw=raw, a=starts, b=ends: raw[a[i]:b[i]]
                found = [list(x or []) for x in earlier[at:to]]
                for matcher in matchers:
                    for start, names in matcher.search(codes, word):
                        row = int(np.searchsorted(first, start, side="right")) - 1
                        if start + matcher.length <= first[row + 1]:
                            found[row] += [{"item_id": n, "first_word": start - int(first[row]),
                                            "n_words": matcher.length} for n in sorted(names, key=str)]
                for own, total in zip(found, np.diff(first).tolist(), strict=True):
                    hit = np.zeros(total, bool)
                    for p in own:
                        hit[p["first_word"]:p["first_word"] + p["n_words"]] = True
                    totals.append(total)
                    hits.append(int(hit.sum()))
                passages += found
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in rest), pa.array(totals, pa.int64()), pa.array(hits, pa.int64()),
                 pa.array(passages, pa.list_(pa.struct([("item_id", pa.string()), ("first_word", pa.int64()),
                                                        ("n_words", pa.int64())])))],
                [*rest, "n_words", "n_hit", "passages"])

    return run


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10,
                            text_col: str = "text", item_col: str = "item_id",
                            item_text_col: str = "text") -> DataFrame:
    """``docs`` with ``n_words``, ``n_hit`` (words inside any passage) and
    ``passages`` (item, first word and length of every occurrence).

    Words are runs of letters, digits and non-ASCII characters, with A-Z
    lower-cased.  An item with fewer than ``window`` words is sought as a
    whole; one without words is never found.  A NULL text has no words.
    Columns of ``docs`` named like the result are replaced.
    """
    added = ["n_words", "n_hit", "passages"]
    rest = [c for c in docs.columns if c not in added]
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).alias("body"))
    total = items.agg(F.sum(F.octet_length("body"))).first()[0] or 0
    parts = -(-total // MAX_ITEM_BYTES) or 1
    schema = with_columns(docs, rest, f"n_words long, n_hit long, passages {PASSAGES}")
    found = docs.select(*rest, F.lit(None).cast(PASSAGES).alias("passages"))
    for part in range(parts):
        own = items.where(F.pmod(F.xxhash64("item", "body"), F.lit(parts)) == part)
        held = docs.sparkSession.sparkContext.broadcast(_matchers([tuple(r) for r in own.toLocalIterator()], window))
        found = found.mapInArrow(_search(held, rest, text_col), schema)
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """``docs`` without the texts that hold a passage of a test item.

    An item of fewer than ``window`` words may be common speech: it tells only
    if such items make up half of the text.
    """
    marked = find_benchmark_passages(docs, benchmark, window)
    whole = F.exists("passages", lambda p: p["n_words"] >= window)
    return marked.where(~whole & ((F.col("n_hit") == 0) | (2 * F.col("n_hit") < F.col("n_words")))).select(*docs.columns)
