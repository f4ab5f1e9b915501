import re
from collections import Counter

import pytest

from aqspark.llm.source_mix import apportion, mix_sources, mixed_texts, source_targets


def test_apportionment_deals_to_the_highest_quotients(spark):
    for votes, seats in (([53, 24, 23], 10), ([990, 1, 1, 1, 1, 1], 7), ([5, 5, 5], 4), ([7], 3), ([0, 4, 9], 5),
                         ([510, *[1] * 60], 90)):
        won = [0] * len(votes)
        for _ in range(seats):
            best = max(range(len(votes)), key=lambda i: (votes[i] / (2 * won[i] + 1), -i))
            won[best] += 1
        parties = spark.createDataFrame([(i, v, seats) for i, v in enumerate(votes)], "id int, votes long, seats long")
        dealt = apportion(parties, "votes", "seats", [], ["id"]).orderBy("id").collect()
        assert [r.blocks for r in dealt] == won


def test_targets_share_out_what_is_cut_off(spark):
    sizes = {"a": 10, "b": 1000, "c": 20, "d": 400, None: 5}
    weights = dict(zip(sizes, (1, 2, 3, 1, 2), strict=True))
    target, open_sources, left = {}, set(sizes), float(sum(sizes.values()))
    while True:
        level = left / sum(weights[s] for s in open_sources)
        full = {s for s in open_sources if level * weights[s] > 3 * sizes[s]}
        if not full:
            break
        target |= {s: 3.0 * sizes[s] for s in full}
        left -= sum(target[s] for s in full)
        open_sources -= full
    target |= {s: level * weights[s] for s in open_sources}
    rows = source_targets(spark.createDataFrame([(s, sizes[s], weights[s]) for s in sizes],
                                                "source string, source_size long, weight int"), 1.0, 3).collect()
    assert {r.source: r.target for r in rows} == pytest.approx(target)


def test_mix_takes_what_its_sources_should_give(odd_documents, no_documents):
    rows = mix_sources(odd_documents).collect()
    assert len(rows) == odd_documents.count()
    words = lambda t: len(re.findall(r"[^\x20\x09-\x0D]+", t or ""))
    assert all(r.size == words(r.text) and 0 <= r.taken <= 3 * r.size for r in rows)
    assert all(r.taken == r.repeats * r.size + r.extra_words for r in rows)
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert {r.source_size for r in own} == {sum(r.size for r in own)}
        assert abs(sum(r.taken for r in own) - own[0].target) <= 8
    key = lambda r: (r.doc_id is None, r.doc_id or 0, r.taken)
    again = mix_sources(odd_documents.repartition(7)).collect()
    assert [r.taken for r in sorted(rows, key=key)] == [r.taken for r in sorted(again, key=key)]
    assert mix_sources(no_documents).count() == 0


def test_given_weights_leave_other_sources_out(spark, odd_documents):
    weights = spark.createDataFrame([("a", 1.0), (None, 3.0)], "source string, weight double")
    rows = mix_sources(odd_documents, weights, budget_share=0.2).collect()
    taken = lambda s: sum(r.taken for r in rows if r.source == s)
    assert taken("b") == taken("ü") == 0 < taken("a") and abs(taken(None) - 3 * taken("a")) < 30


def test_texts_are_written_as_often_and_as_far_as_taken(spark, odd_documents, no_documents):
    docs = odd_documents.selectExpr("*", "length(text) n_chars")
    for share in (0.3, 1.0):
        expected = Counter()
        for r in mix_sources(docs, budget_share=share).collect():
            if r.size:
                expected[r.doc_id, r.text] += r.repeats
            if r.extra_words:
                front = re.match(r"(?:[\x20\x09-\x0D]*[^\x20\x09-\x0D]+){%d}" % r.extra_words, r.text)[0]
                expected[r.doc_id, r.text if r.extra_words == r.size else front] += 1
        found = mixed_texts(docs, budget_share=share)
        assert found.columns == docs.columns
        rows = found.collect()
        assert Counter((r.doc_id, r.text) for r in rows) == +expected
        assert all(r.n_chars == len(r.text) for r in rows)
    assert mixed_texts(no_documents).count() == 0
    # Made-up sources of equal size that weigh 1, 2 and 3.
    even = spark.range(300).selectExpr("id doc_id", "concat('s', id % 3) source", "repeat('word ', 20) text")
    words = Counter()
    for r in mixed_texts(even).collect():
        words[r.source] += len(r.text.split())
    assert all(abs(words[f"s{i}"] - 1000 * (i + 1)) <= 8 for i in range(3))
