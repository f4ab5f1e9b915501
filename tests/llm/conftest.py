import random

import pytest

WORDS = "the of and in that thread stone river glass amber velvet copper lantern meadow harvest".split()


def prose(rng, words):
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(words))


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Made-up documents: copies, near copies, shared passages, and rows with
    NULLs, no words, one long word, a long periodic text and repeated ids."""
    rng = random.Random(5)
    base = [prose(rng, n) for n in (40, 90, 150, 300, 12, 3)]
    passage = prose(rng, 80)
    texts = [*base, *base[:3], None, "", " \n\t ", "x" * 3000, "ab " * 2000, "é" * 700, "The river", "the  RIVER"]
    for text in base[:4]:
        for _ in range(4):
            words = text.split(" ")
            for _ in range(rng.randrange(1, 4)):
                words[rng.randrange(len(words))] = "changed" + str(rng.randrange(9))
            texts.append(" ".join(words))
    for _ in range(6):
        texts.append(f"{prose(rng, 30)}\n{passage}\n{prose(rng, 20)}")
    rows = [(i, t, ("en", "de", None)[i % 3], ("a", "b", None, "ü")[i % 4], 7) for i, t in enumerate(texts)]
    rows.append((0, texts[0], "en", "a", 7))
    rows.append((None, texts[1], "en", "b", 7))
    # n_words is a column that clashes with names of results.
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_words int")


@pytest.fixture(scope="session")
def no_documents(odd_documents):
    return odd_documents.limit(0)
