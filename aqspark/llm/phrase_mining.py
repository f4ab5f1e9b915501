"""Mining of phrases whose words keep company more often than by chance.

Phrases grow by one word a pass.  Tasks number the frequent words of each
language by rank, so neighbours become pairs of small numbers.  The square of
all pairs is cut into tiles: a tile that many pairs fall into is counted by
direct address, one cell a pair, and the rest as sorted coordinates.  Frequent
pairs are then ranked in their turn, and paired with the word after them.

Only the most frequent entries of a level have ranks, as many as every task can
hold.  Less frequent ones, if there are more, go by their hashes, so none is
lost; Spark sums the counts of all tasks by key.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aqspark.llm.counts import most_frequent
from aqspark.llm.text_arrays import LOWER, SpanHasher, mix, text_chunks, words_of
from aqspark.session import run_folder

#: Entries of one level that every task holds (16 bytes each).
RANKED = 1 << 20
#: Ranks along a side of a tile, and pairs from which a tile is counted by
#: direct address.
TILE_BITS, DENSE_PAIRS = 8, 1 << 15
#: Pairs that a task gathers before it counts them, and bytes of text at once.
PAIRS_AT_ONCE, TEXT_AT_ONCE = 1 << 21, 1 << 20

_ENDS_PIECE = np.zeros(256, bool)
_ENDS_PIECE[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_IS_WORD = ~_ENDS_PIECE
_IS_WORD[[0x20, 0x09]] = False

_TURN = 19


def _joined(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Key of the phrase that ``second`` continues; see ``joined_key``."""
    return (first << np.uint64(_TURN) | first >> np.uint64(64 - _TURN)) ^ second


def joined_key(first: Column, second: Column) -> Column:
    """The key of ``first`` turned by some bits, then combined with that of the
    next word, so that the order of words counts."""
    return F.shiftleft(first, _TURN).bitwiseOR(F.shiftrightunsigned(first, 64 - _TURN)).bitwiseXOR(second)


class Ranks:
    """Frequent entries of one level: their keys, and ranks by language."""

    def __init__(self, keys: np.ndarray, groups: np.ndarray, counts: np.ndarray, complete: bool):
        order = np.lexsort((keys, -counts, groups))
        keys, groups = keys[order].view(np.uint64), groups[order]
        # Each language begins a new row of tiles.
        begins = np.flatnonzero(np.append(True, groups[1:] != groups[:-1])) if len(keys) else np.zeros(0, np.int64)
        sizes = np.diff(np.append(begins, len(keys)))
        tiles = -(-sizes >> TILE_BITS)
        ahead = (np.cumsum(tiles) - tiles << TILE_BITS) - begins
        ranks = np.arange(len(keys)) + np.repeat(ahead, sizes)
        self.by_rank = np.zeros(int(tiles.sum()) << TILE_BITS, np.uint64)
        self.by_rank[ranks] = keys
        order = np.argsort(keys)
        self.keys, self.ranks, self.complete = keys[order], ranks[order].astype(np.int32), complete

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """The rank of each key, or -1."""
        if not len(self.keys):
            return np.full(len(keys), -1, np.int32)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.ranks[at], np.int32(-1))


def _sorted_counts(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    order = np.lexsort((second, first))
    first, second = first[order], second[order]
    new = np.flatnonzero(np.append(True, (first[1:] != first[:-1]) | (second[1:] != second[:-1]))[:len(first)])
    return first[new], second[new], np.diff(np.append(new, len(first)))


def count_ranked(first: np.ndarray, second: np.ndarray, size: int,
                 dense: int = DENSE_PAIRS) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Distinct pairs of ranks with their counts; ranks ``second`` are below
    ``size``."""
    across = (size >> TILE_BITS) + 1
    tile = (first.astype(np.int64) >> TILE_BITS) * across + (second >> TILE_BITS)
    tiles, fill = np.unique(tile, return_counts=True)
    tiles = tiles[fill >= dense]
    if len(tiles):
        slot = np.minimum(np.searchsorted(tiles, tile), len(tiles) - 1)
        inside, low = tiles[slot] == tile, (1 << TILE_BITS) - 1
        cell = (slot[inside] << TILE_BITS | first[inside] & low) << TILE_BITS | second[inside] & low
        counts = np.bincount(cell)
        cell = np.flatnonzero(counts)
        at = tiles[cell >> 2 * TILE_BITS]
        yield ((at // across << TILE_BITS) + (cell >> TILE_BITS & low),
               (at % across << TILE_BITS) + (cell & low), counts[cell])
        first, second = first[~inside], second[~inside]
    if len(first):
        key, counts = np.unique(first.astype(np.int64) << 32 | second, return_counts=True)
        yield key >> 32, key & 0xFFFFFFFF, counts


def _words(batch: pa.RecordBatch):
    """For runs of rows (language, its key, text): the first row, lower-cased
    bytes, and of each word its row, span, key, and whether the next word is in
    the same piece."""
    groups = batch.column(1).to_numpy().view(np.uint64)
    for at, to, data, offsets in text_chunks(batch.column(2), TEXT_AT_ONCE):
        starts, ends, first = words_of(_IS_WORD[data], offsets)
        if not len(starts):
            continue
        data = LOWER[data]
        row = np.repeat(np.arange(at, to), np.diff(first))
        keys = mix(SpanHasher(data)(starts, ends) ^ groups[row])
        piece = np.cumsum(_ENDS_PIECE[data])[starts]
        goes_on = np.append((row[1:] == row[:-1]) & (piece[1:] == piece[:-1]), False)
        yield data, row, starts, ends, keys, goes_on


def _count_words(batches):
    for batch in batches:
        for data, row, starts, ends, keys, _ in _words(batch):
            distinct, at, counts = np.unique(keys, return_index=True, return_counts=True)
            data = data.tobytes()
            words = [data[a:b] for a, b in zip(starts[at].tolist(), ends[at].tolist(), strict=True)]
            rows = pa.array(row[at])
            yield pa.RecordBatch.from_arrays(
                [pa.array(distinct.view(np.int64)), batch.column(1).take(rows), batch.column(0).take(rows),
                 pa.array(words, pa.binary()).cast(pa.string()), pa.array(counts)],
                ["key", "group", "lang", "phrase", "n"])


def _count_phrases(levels):
    """Count phrases one word longer than those of the last level."""
    def counted(found, ranked: bool):
        if not found:
            return
        first, second = (np.concatenate(c) for c in zip(*found, strict=True))
        last, words = levels.value[-1], levels.value[0]
        if ranked:
            parts = ((last.by_rank[a], words.by_rank[b], n)
                     for a, b, n in count_ranked(first, second, len(words.by_rank)))
        else:
            parts = [_sorted_counts(first, second)]
        for a, b, n in parts:
            yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64)), pa.array(n)],
                                             ["first", "second", "n"])

    def run(batches):
        ranks, by_rank, by_key, gathered = levels.value, [], [], 0
        for batch in batches:
            for _, _, _, _, keys, goes_on in _words(batch):
                word_rank = rank = ranks[0](keys)
                # An entry without a rank may still be frequent if not all have one.
                phrase, fine, size = keys, (rank >= 0) | (not ranks[0].complete), 1
                for level in ranks[1:]:
                    phrase = _joined(phrase[:-1], keys[size:])
                    rank = level(phrase)
                    fine = (fine[:-1] & fine[1:] & goes_on[size - 1:-1]) & ((rank >= 0) | (not level.complete))
                    size += 1
                # The phrase without its last word and that without its first
                # one are frequent if the whole is.
                begins = np.flatnonzero(fine[:-1] & fine[1:] & goes_on[size - 1:-1])
                last = begins + size
                both = (rank[begins] >= 0) & (word_rank[last] >= 0)
                by_rank.append((rank[begins[both]], word_rank[last[both]]))
                by_key.append((phrase[begins[~both]], keys[last[~both]]))
                gathered += len(begins)
                if gathered > PAIRS_AT_ONCE:
                    yield from counted(by_rank, True)
                    yield from counted(by_key, False)
                    by_rank, by_key, gathered = [], [], 0
        yield from counted(by_rank, True)
        yield from counted(by_key, False)

    return run


def _ranks(table: DataFrame, most: int) -> Ranks:
    """Ranks of the most frequent entries, ``most`` at the utmost."""
    chosen, complete = most_frequent(table, most, "key", "group", "n")
    return Ranks(*(chosen[c].to_numpy() for c in ("key", "group", "n")), complete)


def _key_of(words: Column) -> Column:
    return F.aggregate(F.slice(words, 2, F.size(words)), words[0], joined_key)


def _scored(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """Each phrase with its lowest-scoring cut into two parts."""
    cut = F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k")
    wide = lambda name: F.col(name).cast("decimal(19,0)")
    cuts = phrases.select("key", "a", "words", cut).select(
        "key", "a", "k", _key_of(F.slice("words", 1, F.col("k"))).alias("left"),
        _key_of(F.slice("words", F.col("k") + 1, F.size("words"))).alias("right"))
    cuts = (cuts.join(counts.toDF("left", "l"), "left").join(counts.toDF("right", "r"), "right")
            .withColumn("square", wide("a") * wide("a") * F.lit(1_000_000).cast("decimal(7,0)"))
            .withColumn("product", wide("l") * wide("r")))
    return (cuts.groupBy("key").agg(F.min(F.struct(F.expr("square div product").alias("score"), "k", "l", "r")).alias("cut"))
            .select("key", "cut.l", "cut.r", "cut.score"))


def _covering(phrases: DataFrame) -> DataFrame:
    """The count of the most frequent longer phrase around each phrase."""
    words = F.col("words")
    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.size(words) - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.size(words) - size + 1), lambda at: _key_of(F.slice(words, at, size)))))
    return (phrases.where(F.size(words) > 2).select(F.explode(inner).alias("key"), "a")
            .groupBy("key").agg(F.max("a").alias("around")))


def mine_phrases(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", min_count: int = 10,
                 max_words: int = 3, covered_percent: int = 50, best: int = 2000,
                 ranked: int = RANKED) -> DataFrame:
    """The ``best`` phrases of each language: ``lang``, ``rank``, ``phrase``,
    its count ``a``, the counts ``l`` and ``r`` of its two parts, all words
    ``n`` and ``score``.

    A-Z are lower-cased.  Phrases have 2 to ``max_words`` words, occur
    ``min_count`` times and never cross punctuation or a line's end.  The score
    is a million times a² / (l r), rounded down, for the cut where it is lowest.
    A phrase gives way to a longer one around it that occurs at least
    ``covered_percent`` as often.  Ties go to the more frequent phrase, then in
    the order of bytes.  A NULL language is ``und``; texts that are NULL or
    without words count nothing.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "phrases")
    lang = F.coalesce(F.col(lang_col), F.lit("und"))
    texts = docs.select(lang.alias("lang"), F.xxhash64(lang).alias("group"), F.col(text_col).alias("text"))
    names = ("key", "group", "lang", "phrase")
    (texts.mapInArrow(_count_words, "key long, group long, lang string, phrase string, n long")
     .groupBy(*names).agg(F.sum("n").alias("n")).write.parquet(f"{folder}/words"))
    all_words = spark.read.parquet(f"{folder}/words")
    words = all_words.where(F.col("n") >= min_count)
    tables, levels = [words.select(*names, F.array("key").alias("words"), "n")], [_ranks(words, ranked)]
    for size in range(2, max_words + 1):
        counted = (texts.mapInArrow(_count_phrases(spark.sparkContext.broadcast(levels)),
                                    "first long, second long, n long")
                   .groupBy("first", "second").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))
        (counted.join(tables[-1].drop("n").withColumnRenamed("key", "first"), "first")
         .join(words.select(F.col("key").alias("second"), F.col("phrase").alias("word")), "second")
         .select(joined_key(F.col("first"), F.col("second")).alias("key"), "group", "lang",
                 F.concat_ws(" ", "phrase", "word").alias("phrase"),
                 F.concat("words", F.array("second")).alias("words"), "n").write.parquet(f"{folder}/phrases-{size}"))
        tables.append(spark.read.parquet(f"{folder}/phrases-{size}"))
        if size < max_words:
            levels.append(_ranks(tables[-1], ranked))

    phrases = reduce(DataFrame.union, tables[1:]).withColumnRenamed("n", "a")
    counts = reduce(DataFrame.union, tables).select("key", "n")
    kept = (phrases.join(_covering(phrases), "key", "left")
            .where(F.coalesce(100 * F.col("around") < covered_percent * F.col("a"), F.lit(True))))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (kept.join(_scored(phrases, counts), "key")
            .withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= best)
            .join(all_words.groupBy("lang").agg(F.sum("n").alias("n")), "lang")
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
