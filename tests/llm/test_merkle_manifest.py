"""Manifests against a tree built by plain recursion."""

import hashlib

import pytest

from aqspark.llm.merkle_manifest import digest_of, fold, merkle_manifest


def sha(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def plain_tree(digests):
    """The root, and each leaf's siblings from the leaf up."""
    groups, proofs, nodes = [[i] for i in range(len(digests))], [[] for _ in digests], list(digests)
    while len(nodes) > 1:
        for i, members in enumerate(groups):
            for m in members:
                proofs[m] += [nodes[i ^ 1]] if i ^ 1 < len(nodes) else []
        nodes = [sha(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
        groups = [sum(groups[i:i + 2], []) for i in range(0, len(groups), 2)]
    return nodes[0], proofs


@pytest.fixture(scope="module")
def rows(spark):
    sizes = {None: 1, "": 2, "en": 77, "de": 16, "é": 9, "fr": 5}
    data = [(100 * at + i, lang, None if i % 5 == 3 else f"tëxt {i}", i % 4 == 0)
            for at, (lang, n) in enumerate(sizes.items()) for i in range(n)]
    # root is a column that clashes with a name of the result.
    return spark.createDataFrame([(*r, "x") for r in data], "doc_id long, lang string, text string, odd boolean, root string")


@pytest.mark.parametrize("levels", [1, 3, 12])
def test_manifest_equals_plain_trees(rows, levels):
    leaves = rows.repartition(5).select(
        "*", digest_of("doc_id", "lang", "text").alias("leaf"),
        digest_of("doc_id", "lang", "odd").alias("other")).selectExpr("*", "if(odd, other, leaf) as later")
    found = merkle_manifest(leaves, "lang", "doc_id", checked_col="later", block_levels=levels).collect()
    assert len(found) == rows.count()
    groups = {}
    for row in sorted(found, key=lambda r: r.doc_id):
        written = [str(row.doc_id), row.lang, row.text]
        assert row.leaf == sha(*("-" if w is None else f"{len(w.encode())}:{w}" for w in written))
        groups.setdefault(row.lang, []).append(row)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [plain_tree([r.leaf for r in groups[g]]) for g in names]
    root, above = plain_tree([t[0] for t in trees])
    for name, (subroot, proofs), suffix in zip(names, trees, above, strict=True):
        for row, proof in zip(groups[name], proofs, strict=True):
            assert (row.subroot, row.root) == (subroot, root)
            assert [p.digest for p in row.proof if p.digest] == proof + suffix
            assert fold(row.leaf, row.proof) == root
            assert row.folded_root == fold(row.later, row.proof)
            assert (row.folded_root == root) == (not row.odd)


def test_repeated_rows_and_none(spark, rows):
    twice = rows.limit(3).union(rows.limit(3)).selectExpr("cast(null as long) as doc_id", "lang", "text", "'ab' as leaf")
    found = merkle_manifest(twice, "lang", "doc_id").collect()
    assert len(found) == 6 and all(r.folded_root == r.root for r in found)
    assert merkle_manifest(twice.limit(0), "lang", "doc_id").collect() == []
