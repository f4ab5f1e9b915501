"""A Merkle manifest of a dataset: one root digest, and a proof for every row.

Rows are the leaves of a binary tree for each group, and the groups' roots are
the leaves of a last tree.  Digests travel by time-forward processing.  Every
node has a label, from the leaves up; a sorted exchange hands each task a run of
labels, and in the task a priority queue holds the digests on their way until
their parent's label is due.  A task thus folds a block of leaves into one
digest, and a few rounds of blocks reach the root.  A second sweep goes through
the labels backwards: it hands each node's proof down to its children, which put
their sibling before it.
"""

from __future__ import annotations

import hashlib
from functools import partial
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aqspark.llm.text_arrays import map_groups, with_columns
from aqspark.session import run_folder

#: Levels of a tree that one task folds at once; a block has two to the power
#: of it leaves.
BLOCK_LEVELS = 12

_PROOF = "array<struct<digest:string,before:boolean>>"


def digest_of(*columns: str) -> Column:
    """Lower-case hex SHA-256 of the values, each written as its length in
    bytes, a colon and its text, or as a dash if NULL."""
    def written(name: str) -> Column:
        text = F.col(name).cast("string")
        return F.when(text.isNull(), "-").otherwise(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text))

    return F.sha2(F.concat(*map(written, columns)).cast("binary"), 256)


def _hash(*digests: str) -> str:
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def fold(digest: str, proof) -> str:
    """The root that ``digest`` leads to along its proof: pairs of a sibling,
    None for a node without one, and whether that comes first."""
    for sibling, before in proof:
        digest = _hash(digest) if sibling is None else _hash(sibling, digest) if before else _hash(digest, sibling)
    return digest


def _levels(size: int, most: int) -> int:
    return min((size - 1).bit_length(), most)


def _blocks(size: int, most: int) -> int:
    return size + (1 << most) - 1 >> most


def _sweep(digests: list[str], levels: int) -> dict[tuple[int, int], str]:
    """The digest of every node by its label (level, place), in that order."""
    nodes, queue = {}, [((0, place), digest) for place, digest in enumerate(digests)]
    while queue:
        label, digest = heappop(queue)
        nodes[label] = digest
        level, place = label
        if level < levels and (place % 2 or place == (len(digests) - 1) >> level):
            own = (digest,) if place % 2 == 0 else (nodes[level, place - 1], digest)
            heappush(queue, ((level + 1, place // 2), _hash(*own)))
    return nodes


def _sweep_back(nodes: dict[tuple[int, int], str], levels: int, proof: tuple) -> list[tuple]:
    """The proof of each leaf, given that of the block's root."""
    proofs = {(levels, 0): proof}
    for level, place in reversed(nodes):
        if level < levels:
            sibling = nodes.get((level, place ^ 1))
            proofs[level, place] = ((sibling, place % 2 == 1), *proofs[level + 1, place // 2])
    return [proofs[0, place] for place in range(sum(level == 0 for level, _ in nodes))]


def _fold_block(most: int, table: pa.Table) -> pa.RecordBatch:
    size = table["size"][0].as_py()
    *_, root = _sweep(table["digest"].to_pylist(), _levels(size, most)).values()
    return pa.RecordBatch.from_pylist([{"tree": table["tree"][0].as_py(), "place": table["block"][0].as_py(),
                                        "size": _blocks(size, most), "digest": root}])


def _prove_block(most: int, table: pa.Table) -> pa.RecordBatch:
    """Rows of a block with their proofs; its first row brings the root's."""
    given, table = table.slice(0, 1), table.slice(1).combine_chunks()
    levels = _levels(table["size"][0].as_py(), most)
    suffix = tuple((p["digest"], p["before"]) for p in given["proof"][0].as_py())
    proofs = _sweep_back(_sweep(table["digest"].to_pylist(), levels), levels, suffix)
    siblings, before = zip(*(p for own in proofs for p in own), strict=True) if any(proofs) else ((), ())
    proof = pa.ListArray.from_arrays(
        pa.array(np.cumsum([0, *map(len, proofs)]), pa.int32()),
        pa.StructArray.from_arrays([pa.array(siblings, pa.string()), pa.array(before, pa.bool_())], ["digest", "before"]))
    folded = [fold(d, p) for d, p in zip(table["checked"].to_pylist(), proofs, strict=True)]
    same = np.zeros(table.num_rows, np.int64)
    return pa.RecordBatch.from_arrays(
        [*(table[c].combine_chunks() for c in ("tree", "place", "digest", "row")), proof,
         *(given[c].combine_chunks().take(pa.array(same)) for c in ("subroot", "root")), pa.array(folded, pa.string())],
        ["tree", "place", "digest", "row", "proof", "subroot", "root", "folded"])


def _placed(leaves: DataFrame, folder: str) -> DataFrame:
    """Store leaves (tree, order, digest, checked, row) with their ``place`` in
    the tree and its ``size``.

    Rows are sorted across all tasks, so a tree may be of any size.
    """
    (leaves.withColumn("turn", F.monotonically_increasing_id())
     .repartitionByRange("tree", "order", "digest", "turn").sortWithinPartitions("tree", "order", "digest")
     .drop("turn", "order").withColumn("at", F.monotonically_increasing_id()).write.parquet(folder))
    rows = leaves.sparkSession.read.parquet(folder).withColumn("part", F.shiftright("at", 33))
    tree = Window.partitionBy("tree")
    runs = (rows.groupBy("tree", "part").agg(F.count("*").alias("n"), F.min("at").alias("from"))
            .select("tree", "part", F.sum("n").over(tree).alias("size"),
                    (F.sum("n").over(tree.orderBy("part")) - F.col("n") - F.col("from")).alias("shift")))
    return (rows.join(runs, ["tree", "part"])
            .select("tree", (F.col("at") + F.col("shift")).alias("place"), "size", "digest", "checked", "row"))


def _fold_trees(leaves: DataFrame, folder: str, most: int) -> tuple[list[DataFrame], DataFrame]:
    """The nodes at which blocks begin, round by round, and the roots."""
    spark, rounds = leaves.sparkSession, [leaves]
    largest = leaves.agg(F.max("size")).first()[0] or 0
    while largest > 1:
        (map_groups(rounds[-1].select("tree", F.shiftright("place", most).alias("block"), "place", "size", "digest"), ["tree", "block"], ["place"],
                    partial(_fold_block, most), "tree string, place long, size long, digest string")
         .write.parquet(f"{folder}/{len(rounds)}"))
        rounds.append(spark.read.parquet(f"{folder}/{len(rounds)}"))
        largest = _blocks(largest, most)
    return rounds, rounds[-1].select("tree", "digest")


def _prove_trees(rounds: list[DataFrame], proofs: DataFrame, most: int) -> DataFrame:
    """Hand the proofs of the roots (tree, place, proof, subroot, root) down to
    the leaves."""
    for nodes in [*reversed(rounds[1:-1]), rounds[0]]:
        if "row" not in nodes.columns:
            nodes = nodes.select("*", F.lit(None).cast("string").alias("row"), F.col("digest").alias("checked"))
        both = nodes.select("*", F.shiftright("place", most).alias("block")).unionByName(
            proofs.select("tree", F.col("place").alias("block"), F.lit(-1).cast("long").alias("place"), "proof",
                          "subroot", "root"), allowMissingColumns=True)
        proofs = map_groups(both, ["tree", "block"], ["place"], partial(_prove_block, most), with_columns(
            nodes, ["tree", "place", "digest", "row"],
            f"proof {_PROOF}, subroot string, root string, folded string"))
    return proofs


def merkle_manifest(rows: DataFrame, group_col: str, order_col: str, digest_col: str = "leaf",
                    checked_col: str | None = None, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """``rows`` with ``subroot``, ``root``, ``proof`` and ``folded_root``.

    The leaves of a group ascend by ``order_col``, NULL first, then by digest;
    the groups ascend in the order of bytes, NULL first.  Two nodes after one
    another become the digest of both, and a last one alone that of itself,
    until one is left.  ``proof`` lists the siblings from the leaf to the root,
    each with whether it comes ``before`` the node, and a NULL digest where
    there is none.  ``folded_root`` is where the proof leads from
    ``checked_col``, a digest taken later, by default the leaf's own: it equals
    ``root`` if the row is unchanged.  Columns of ``rows`` named like the result
    are replaced; no rows give none.
    """
    folder = run_folder(rows.sparkSession, "manifest")
    added = ["subroot", "root", "proof", "folded_root"]
    kept = [c for c in rows.columns if c not in added]
    leaves = _placed(rows.select(
        F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit("")).alias("tree"),
        F.col(order_col).alias("order"), F.col(digest_col).alias("digest"),
        F.col(checked_col or digest_col).alias("checked"), F.struct(*kept).alias("row")), f"{folder}/leaves")
    rounds, subroots = _fold_trees(leaves, f"{folder}/groups", block_levels)
    groups = _placed(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("order"), "digest",
                                     F.col("digest").alias("checked"), F.struct("tree").alias("row")), f"{folder}/subroots")
    group_rounds, root = _fold_trees(groups, f"{folder}/all", block_levels)
    top = root.select("tree", F.lit(0).cast("long").alias("place"), F.array().cast(_PROOF).alias("proof"),
                      F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"))
    by_group = _prove_trees(group_rounds, top, block_levels).select(
        F.col("row.tree").alias("tree"), F.lit(0).cast("long").alias("place"), "proof",
        F.col("digest").alias("subroot"), "root")
    return _prove_trees(rounds, by_group, block_levels).select(
        "row.*", "subroot", "root", "proof", F.col("folded").alias("folded_root"))
