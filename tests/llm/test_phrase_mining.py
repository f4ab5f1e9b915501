"""Mined phrases against plain counting."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from aqspark.llm.phrase_mining import count_ranked, mine_phrases


def plain(rows, min_count, max_words, best):
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", lower):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang] += len(words)
            for size in range(1, max_words + 1):
                counts.update((lang, tuple(words[i:i + size])) for i in range(len(words) - size + 1))
    frequent = {k: a for k, a in counts.items() if len(k[1]) > 1 and a >= min_count}
    around = Counter()
    for (lang, words), a in frequent.items():
        for size in range(2, len(words)):
            for i in range(len(words) - size + 1):
                inner = (lang, words[i:i + size])
                around[inner] = max(around[inner], a)
    out = []
    for lang in totals:
        found = []
        for (own, words), a in frequent.items():
            if own == lang and 100 * around[own, words] < 50 * a:
                parts = [(counts[lang, words[:k]], counts[lang, words[k:]]) for k in range(1, len(words))]
                score, k = min((1_000_000 * a * a // (x * y), k) for k, (x, y) in enumerate(parts))
                found.append((-score, -a, " ".join(words).encode(), *parts[k]))
        for rank, (score, a, phrase, x, y) in enumerate(sorted(found)[:best], 1):
            out.append((lang, rank, phrase.decode(), -a, x, y, totals[lang], -score))
    return sorted(out)


@pytest.fixture(scope="module")
def texts():
    """Made-up texts in which some words often follow one another."""
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(25)] + ["New York City", "é ü", "it's", "x", "x x x", "Ça"]
    rows = [(rng.choice(["en", "de", None, "und"]),
             "".join(rng.choice(vocabulary) + rng.choice([" ", " ", " ", "\t ", ". ", ",", "\r\n"])
                     for _ in range(rng.randrange(120)))) for _ in range(900)]
    return [*rows, ("en", None), ("fr", ""), (None, " ,. "), ("en", "y" * 4000), ("en", "again and " * 3000)]


@pytest.mark.parametrize("max_words, ranked", [(3, 1 << 20), (3, 12), (3, 0), (4, 1 << 20), (4, 20), (2, 5)])
def test_phrases_equal_plain_counting(spark, texts, max_words, ranked):
    docs = spark.createDataFrame([(l, t, "extra") for l, t in texts], "lang string, text string, phrase string")
    rows = mine_phrases(docs.repartition(3), max_words=max_words, best=40, ranked=ranked).collect()
    expected = plain(texts, 10, max_words, 40)
    assert len(expected) > 100
    assert sorted(map(tuple, rows)) == expected


def test_counts_that_pass_64_bits(spark):
    from aqspark.llm.phrase_mining import _scored

    a, left, right = 3_000_000_000_000, 3_000_000_000_001, 4_000_000_000_003
    phrases = spark.createDataFrame([(7, a, [1, 2])], "key long, a long, words array<long>")
    counts = spark.createDataFrame([(1, left), (2, right)], "key long, n long")
    assert tuple(_scored(phrases, counts).first()) == (7, left, right, 1_000_000 * a * a // (left * right))


def test_tiles_count_like_sorting():
    rng = np.random.default_rng(1)
    first, second = (np.minimum(rng.zipf(1.3, 50_000), 3000).astype(np.int32) for _ in range(2))
    found = {}
    for a, b, n in count_ranked(first, second, 3001, dense=500):
        found |= {(x, y): c for x, y, c in zip(a.tolist(), b.tolist(), n.tolist(), strict=True)}
    assert found == Counter(zip(first.tolist(), second.tolist(), strict=True))


def test_no_documents(no_documents):
    assert mine_phrases(no_documents).collect() == []
