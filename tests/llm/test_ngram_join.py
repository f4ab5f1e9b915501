import random
import re

import numpy as np
import pytest

from aqspark.llm import ngram_join
from aqspark.llm.ngram_join import PrefixTree, keep_one_per_group, near_duplicates


def shingles(text, words):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    found = re.findall(r"[^\x20\x09-\x0D]+", lower)
    return {tuple(found[i:i + words]) for i in range(max(1, len(found) - words + 1))} if found else set()


def brute_force(rows, words, percent):
    sets = {i: shingles(t, words) for i, t in rows}
    part = {i: i for i in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if sets[a] and 100 * both >= percent * len(sets[a] | sets[b]):
                low, high = sorted((part[a], part[b]))
                part = {k: low if v == high else v for k, v in part.items()}
    return {i: (len(sets[i]), part[i]) for i in sets}


@pytest.mark.parametrize(("words", "percent"), [(3, 90), (5, 80)])
@pytest.mark.parametrize("cell", [2000, 3])
def test_equals_brute_force(odd_documents, words, percent, cell, monkeypatch):
    monkeypatch.setattr(ngram_join, "CELL", cell)
    rows = {(r.doc_id, r.text) for r in odd_documents.collect() if r.doc_id is not None}
    found = near_duplicates(odd_documents, words, percent).collect()
    assert len(found) == odd_documents.count()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found if r.doc_id is not None} \
        == brute_force(rows, words, percent)
    assert [r.component_id for r in found if r.doc_id is None] == [None]


def test_tree_links_connect_what_all_pairs_connect():
    rng = random.Random(1)
    for _ in range(60):
        sets = [np.array(sorted(rng.sample(range(24), rng.randrange(10, 22))), np.uint64) for _ in range(14)]
        part = list(range(14))
        for a in range(14):
            for b in range(a):
                both = len(set(sets[a].tolist()) & set(sets[b].tolist()))
                if 100 * both >= 80 * (len(sets[a]) + len(sets[b]) - both):
                    part = [part[b] if p == part[a] else p for p in part]
        joined = list(range(14))
        for a, b in PrefixTree(sets, 80).spanning_links():
            joined = [joined[b] if p == joined[a] else p for p in joined]
        same = lambda p: [[x == y for y in p] for x in p]
        assert same(joined) == same(part)


def test_one_of_each_group_stays(odd_documents, no_documents):
    kept = keep_one_per_group(odd_documents)
    assert kept.columns == odd_documents.columns
    groups = near_duplicates(odd_documents)
    # The row without an id is a copy of one that has an id.
    expected = {r.doc_id for r in groups.collect() if r.doc_id is not None and r.doc_id == r.component_id}
    assert sorted(r.doc_id for r in kept.collect()) == sorted(expected)
    assert keep_one_per_group(no_documents).count() == 0


def test_copies_under_one_id_or_none_go(spark):
    # Made-up texts: a row delivered twice, two texts under one id, copies without an id.
    a, b, c = (" ".join(f"{name}{i}" for i in range(30)) for name in "abc")
    docs = spark.createDataFrame([(5, a), (5, a), (3, a), (5, b), (None, c), (None, c), (None, b), (None, None)],
                                 "doc_id long, text string")
    kept = [(r.doc_id, r.text) for r in keep_one_per_group(docs).collect()]
    assert sorted(kept, key=str) == sorted([(3, a), (5, b), (None, c), (None, None)], key=str)


def test_ids_with_several_versions_each_keep_their_links(spark):
    # Made-up texts: each pair of ids holds two versions, all four alike in part.
    rng = random.Random(3)
    rows = []
    for a in range(0, 24, 2):
        text = [f"{a}x{rng.randrange(10 ** 6)}" for _ in range(60)]
        text[30] = "long" * 20 + str(a)
        for version in range(2):
            for i in (a, a + 1):
                words = list(text)
                words[-1 - version] = f"v{version}i{i}"
                rows.append((i, " ".join(words)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = near_duplicates(docs).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i - i % 2 for i, _ in rows}
