"""Near-duplicate documents by an exact Jaccard join of word n-gram sets.

Every n-gram has a place in one global order, the longest first, because long
n-grams are rare unless a text is copied.  Two sets that are similar enough
then share an n-gram among the first few of each (the prefix), so these few
n-grams bring candidates together:

1. Documents with equal sets form one class; one member stands for it.
2. Classes sharing a prefix n-gram are compared by a parity sketch, whose
   distance never exceeds the size of the sets' difference, so no similar pair
   is lost.  That leaves small families of look-alikes.
3. The full sets of a family are stored in a prefix tree in the global order.
   Each set walks the tree, sharing the overlap counted on common paths, and
   leaves subtrees whose remaining length cannot reach the needed overlap.

Families and n-grams shared by more than ``CELL`` classes are dealt out in
cells that cover every pair of blocks, so no task holds an unbounded group.
Only links that join separate parts of a family are written, never all pairs.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aqspark.llm.text_arrays import (
    LOWER, WHITE_SPACE, SpanHasher, map_groups, text_chunks, windows_of, words_of)
from aqspark.operators.components import connected_components
from aqspark.operators.sizing import bounded_broadcast
from aqspark.session import run_folder

#: Classes compared with each other in one go; larger groups are split.
CELL = 1000


def ngram_sets(column: pa.Array, words: int):
    """Yield (row, set) with the set as an ascending array of 64-bit codes.

    A code holds 255 less the n-gram's length in its top byte and a hash
    below, so numeric order is the global order.
    """
    for at, _, data, offsets in text_chunks(column):
        data = LOWER[data]
        starts, ends, first = words_of(~WHITE_SPACE[data], offsets)
        hashes = SpanHasher(data)(starts, ends)
        lengths = np.concatenate(([0], np.cumsum(ends - starts)))
        of_windows = SpanHasher(hashes)
        begin = windows_of(first, words)
        codes = _codes(of_windows, lengths, begin, begin + words)
        bounds = np.concatenate(([0], np.cumsum(np.maximum(np.diff(first) - words + 1, 0))))
        for i, (a, b, w, v) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist(),
                                             first[:-1].tolist(), first[1:].tolist(), strict=True)):
            if b > a:
                yield at + i, np.unique(codes[a:b])
            elif v > w:
                yield at + i, _codes(of_windows, lengths, np.array([w]), np.array([v]))
            else:
                yield at + i, codes[:0]


def _codes(hasher, lengths, begin, end):
    size = np.minimum(lengths[end] - lengths[begin], 255).astype(np.uint64)
    return ((np.uint64(255) - size) << np.uint64(56)) | (hasher(begin, end) >> np.uint64(8))


def set_key(codes: np.ndarray) -> bytes:
    return hashlib.blake2b(codes.tobytes(), digest_size=16).digest()


def _features(words: int, min_percent: int):
    def run(batches):
        for batch in batches:
            ids, sizes, keys, prefixes, sketches = [], [], [], [], []
            for row, codes in ngram_sets(batch.column(1), words):
                n = len(codes)
                ids.append(row)
                sizes.append(n)
                keys.append(set_key(codes))
                # A smaller set is linked with equal sets only.
                alone = n * (100 - min_percent) < min_percent - (100 - min_percent)
                needed = -(-n * min_percent // 100)
                prefixes.append(codes[:0 if alone else n - needed + 1].view(np.int64))
                # Ten bits for each n-gram that may differ keep long texts apart.
                bits = 1 << max(9, (n * (100 - min_percent) // 10).bit_length())
                parity = np.bincount((codes & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
                sketches.append(np.packbits(parity.astype(np.uint8)).tobytes())
            offsets = np.concatenate(([0], np.cumsum([len(p) for p in prefixes]))).astype(np.int32)
            flat = np.concatenate(prefixes) if prefixes else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(ids, pa.int64())), pa.array(sizes, pa.int64()),
                 pa.array(keys, pa.binary()), pa.ListArray.from_arrays(offsets, flat),
                 pa.array(sketches, pa.binary())],
                ["id", "n", "key", "prefix", "sketch"])

    return run


def _cells(df: DataFrame, group: str, member: str) -> DataFrame:
    """Add ``cell``: rows of a large group are repeated so that every two of
    them meet in one cell of at most two blocks."""
    rows = Window.partitionBy(group)
    blocks = F.ceil(F.col("_size") / CELL).cast("int")
    block = F.floor((F.col("_at") - 1) / CELL).cast("int")
    partners = F.when(blocks == 1, F.array(F.lit(0))).otherwise(
        F.transform(F.filter(F.sequence(F.lit(0), blocks - 1), lambda j: j != block),
                    lambda j: F.least(j, block) * blocks + F.greatest(j, block)))
    return (df.withColumn("_size", F.count("*").over(rows))
            .withColumn("_at", F.row_number().over(rows.orderBy(member)))
            .where("_size > 1").withColumn("cell", F.explode(partners)).drop("_size", "_at"))


def _edges(found: list[tuple[int, int]]) -> pa.RecordBatch | None:
    if not found:
        return None
    a, b = zip(*found, strict=True)
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def _folded(sketch: np.ndarray, width: int) -> np.ndarray:
    """A sketch at a smaller width; parities of bits that meet add up."""
    return np.bitwise_xor.reduce(sketch.reshape(-1, width), 0)


def _alike_by_sketch(min_percent: int):
    """Spanning links between members whose sketches allow the similarity."""
    # Similar sets differ in size, and so in width, by this many halvings.
    halvings = (-(-100 // min_percent) - 1).bit_length()

    def run(group: pa.Table):
        ids, sizes = group["rep"].to_numpy(), group["n"].to_numpy()
        sketches = [np.frombuffer(x, np.uint64) for x in group["sketch"].to_pylist()]
        widths = np.array([len(x) for x in sketches])
        at_width: dict[int, np.ndarray] = {}
        left, found = np.arange(len(ids)), []
        while len(left):
            stack, left = [left[0]], left[1:]
            while stack and len(left):
                at = stack.pop()
                width = max(int(widths[at]) >> halvings, int(widths.min()))
                if width not in at_width:
                    at_width[width] = np.stack([_folded(x, width) if len(x) >= width else np.zeros(width, np.uint64)
                                                for x in sketches])
                small = np.minimum(sizes[left], sizes[at])
                large = np.maximum(sizes[left], sizes[at])
                near = np.flatnonzero((widths[left] >= width) & (100 * small >= min_percent * large))
                table = at_width[width]
                apart = np.bitwise_count(table[left[near]] ^ table[at]).sum(1, dtype=np.int64)
                near = near[apart * (100 + min_percent) <= (100 - min_percent) * (small + large)[near]]
                found += [(int(ids[at]), int(ids[x])) for x in left[near]]
                stack += left[near].tolist()
                left = np.delete(left, near)
        return _edges(found)

    return run


class PrefixTree:
    """The sets of one family in a prefix tree, joined with each other.

    Sets are kept as ranks in the global order.  A node stands for the run of
    ranks that its members share next; the overlap of that run with every set
    is counted once and serves all members below.
    """

    def __init__(self, sets: list[np.ndarray], min_percent: int):
        self.size = np.array([len(s) for s in sets])
        self.min_percent = min_percent
        _, ranks = np.unique(np.concatenate(sets), return_inverse=True)
        self.sets = np.split(ranks, np.cumsum(self.size)[:-1])
        self.holders = np.repeat(np.arange(len(sets)), self.size)[np.argsort(ranks, kind="stable")]
        self.first = np.searchsorted(np.sort(ranks), np.arange(ranks.max() + 2))

    def _overlap(self, run: np.ndarray) -> np.ndarray:
        """How many ranks of ``run`` each set holds."""
        counts = self.first[run + 1] - self.first[run]
        skipped = np.repeat(self.first[run] - np.cumsum(counts) + counts, counts)
        return np.bincount(self.holders[np.arange(len(skipped)) + skipped], minlength=len(self.sets))

    def spanning_links(self) -> list[tuple[int, int]]:
        """Links that hold each group of connected sets together."""
        group, found = np.arange(len(self.sets)), []
        order = sorted(range(len(self.sets)), key=lambda i: self.sets[i].astype(">i8").tobytes())
        stack = [(order, 0, np.zeros(len(order), np.int64))]
        while stack:
            members, depth, overlap = stack.pop()
            size, percent = self.size[members], self.min_percent
            # What is left below a node bounds the overlap still to come.
            best = overlap + np.minimum(size.max() - depth, self.size - overlap)
            open_sets = (100 + percent) * best >= percent * (self.size + size.min())
            groups = np.unique(group[members])
            if len(groups) == 1 and not (open_sets & (group != groups[0])).any():
                continue
            a, b = self.sets[members[0]], self.sets[members[-1]]
            end = min(len(a), len(b))
            differ = np.flatnonzero(a[depth:end] != b[depth:end])
            end = depth + int(differ[0]) if len(differ) else end
            if end > depth:
                overlap = overlap + self._overlap(a[depth:end])
            rest = [m for m in members if self.size[m] > end]
            for m in members[:len(members) - len(rest)]:
                alike = 100 * overlap >= percent * (self.size + end - overlap)
                for other in np.flatnonzero(alike & (group != group[m])).tolist():
                    if group[other] != group[m]:
                        found.append((m, other))
                        group[group == group[other]] = group[m]
            following = [self.sets[m][end] for m in rest]
            cuts = [0, *(i for i in range(1, len(rest)) if following[i] != following[i - 1]), len(rest)]
            stack += [(rest[x:y], end, overlap) for x, y in zip(cuts[:-1], cuts[1:], strict=True) if y > x]
        return found


def _links_by_tree(min_percent: int):
    """Spanning links of the exact similarity graph of one family."""
    def run(group: pa.Table):
        ids = group["rep"].to_pylist()
        tree = PrefixTree([np.frombuffer(x, np.uint64) for x in group["codes"].to_pylist()], min_percent)
        return _edges([(ids[a], ids[b]) for a, b in tree.spanning_links()])

    return run


def _family_sets(words: int):
    def run(batches):
        for batch in batches:
            key, keep, codes = batch.column(4), [], []
            for row, found in ngram_sets(batch.column(1), words):
                if set_key(found) == key[row].as_py():
                    keep.append(row)
                    codes.append(found.tobytes())
            rows = pa.array(keep, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(2).take(rows), batch.column(3).take(rows), pa.array(codes, pa.binary())],
                ["rep", "family", "codes"])

    return run


def near_duplicates(docs: DataFrame, words: int = 5, min_percent: int = 80,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_shingles, component_id) for every row of ``docs``.

    Words are runs of bytes other than ASCII white space, with A-Z lower-cased.
    A text with fewer than ``words`` words has its whole sequence as its only
    n-gram; one without words, or NULL, has none and belongs to nothing but
    itself.  Texts are linked when the Jaccard similarity of their n-gram sets
    is at least ``min_percent`` / 100, and a component is named by the smallest
    id that links reach.  Rows that share an id get one component.  A row with
    a NULL id takes part in no link and has a NULL component.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "ngram-join")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    (texts.mapInArrow(_features(words, min_percent),
                      "id long, n long, key binary, prefix array<long>, sketch binary")
     .write.parquet(f"{folder}/features"))
    features = spark.read.parquet(f"{folder}/features")

    known = features.where("n > 0 and id is not null")
    (known.groupBy("key").agg(F.min("id").alias("rep"), F.first("n").alias("n"),
                              F.first("prefix").alias("prefix"), F.first("sketch").alias("sketch"))
     .write.parquet(f"{folder}/classes"))
    classes = spark.read.parquet(f"{folder}/classes")

    grams = classes.select("rep", "n", F.xxhash64("key").alias("mark"), F.explode("prefix").alias("gram"))
    # Of n-grams shared by the same classes, one is enough.  Classes are told
    # apart by their keys, since one id may stand for several.
    lists = (grams.groupBy("gram").agg(F.count("*").alias("size"),
                                       F.bit_xor("mark").alias("members")).where("size > 1")
             .groupBy("size", "members").agg(F.min("gram").alias("gram")).select("gram").checkpoint())
    # A class needs a neighbour of similar size in the list.
    by_size = Window.partitionBy("gram").orderBy("n", "rep")
    near = (grams.join(bounded_broadcast(lists), "gram")
            .withColumn("_less", F.lag("n").over(by_size)).withColumn("_more", F.lead("n").over(by_size))
            .where(f"100 * _less >= {min_percent} * n or 100 * n >= {min_percent} * _more"))
    postings = _cells(near.select("rep", "gram"), "gram", "rep")
    alike = map_groups(postings.join(classes.select("rep", "n", "sketch"), "rep"), ["gram", "cell"],
                       ["rep"], _alike_by_sketch(min_percent), "a long, b long").distinct()
    families = connected_components(alike)

    members = bounded_broadcast(
        families.join(classes.select(F.col("rep").alias("node"), "key"), "node")
        .select(F.col("node").alias("rep"), F.col("component").alias("family"), "key").checkpoint())
    sets = (texts.join(members, F.col("id") == F.col("rep"))
            .select("id", "text", "rep", "family", "key")
            .mapInArrow(_family_sets(words), "rep long, family long, codes binary"))
    links = map_groups(_cells(sets, "family", "rep"), ["family", "cell"], ["rep"],
                       _links_by_tree(min_percent), "a long, b long")
    # Rows that repeat an id with another text tie their classes together.
    same_id = known.join(classes.select("key", "rep"), "key").where("id != rep").select(
        F.col("id").alias("a"), F.col("rep").alias("b"))
    repeated = same_id.join(classes.select(F.col("rep").alias("a")), "a", "left_semi")
    parts = connected_components(links.union(repeated))
    of_class = (classes.select("key", "rep").join(parts, F.col("rep") == F.col("node"), "left")
                .select("key", F.coalesce("component", "rep").alias("component_id")))
    return (features.select("id", "n", F.when(F.col("id").isNotNull(), F.col("key")).alias("key"))
            .join(of_class, "key", "left")
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
                    F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id"))
                    .alias("component_id")))


def keep_one_per_group(docs: DataFrame, words: int = 5, min_percent: int = 80,
                       id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of each group of near-duplicates, that with the smallest id; any
    id comes before NULL.  Rows that share an id are compared like others, and
    rows without words stay."""
    spark = docs.sparkSession
    folder = run_folder(spark, "one-per-group")
    docs.withColumn("_row", F.monotonically_increasing_id()).write.parquet(folder)
    rows = spark.read.parquet(folder)
    found = near_duplicates(rows, words, min_percent, "_row", text_col).select("_row", "component_id").checkpoint()
    # A row alone in its component needs no choice.
    groups = bounded_broadcast(found.where("_row != component_id").select("component_id").distinct().checkpoint())
    members = found.join(groups, "component_id").join(rows.select("_row", F.col(id_col).alias("_id")), "_row")
    first = members.groupBy("component_id").agg(
        F.min(F.struct(F.col("_id").isNull(), "_id", "_row"))["_row"].alias("_first"))
    extra = bounded_broadcast(members.join(first, "component_id").where("_row != _first").select("_row").checkpoint())
    return rows.join(extra, "_row", "left_anti").select(docs.columns)
