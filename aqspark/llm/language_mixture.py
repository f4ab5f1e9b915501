"""Language identification as a mixture: each word of a text comes from one of
several languages, and expectation-maximisation estimates their shares.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aqspark.llm.text_arrays import CHUNK_BYTES, LOWER, text_chunks, with_columns, words_of

#: Three-byte n-grams are counted in this many buckets.
BUCKETS = 1 << 15

#: Letters in lower case and all bytes of non-ASCII characters; the rest is 0.
LETTER = LOWER.copy()
LETTER[:128][[not chr(b).isalpha() for b in range(128)]] = 0


def _grams(data: np.ndarray) -> np.ndarray:
    """Bucket of the n-gram around each byte: before, at and after it."""
    wide = np.concatenate(([0], data, [0])).astype(np.uint32)
    code = wide[:-2] | wide[1:-1] << np.uint32(8) | wide[2:] << np.uint32(16)
    return ((code * np.uint32(2654435761)) >> np.uint32(17)).astype(np.int64)


def fit_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> dict[str, np.ndarray]:
    """Log-probabilities of the n-gram buckets for each language, from all
    rows of ``docs`` that have a text and a language."""
    def count(batches):
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch.column(1).to_pylist(), object)
            for at, to, data, offsets in text_chunks(batch.column(0)):
                data = LETTER[data]
                grams, own = _grams(data), langs[at:to]
                for lang in set(own):
                    inside = np.repeat(own == lang, np.diff(offsets)) & (data > 0)
                    sums.setdefault(lang, np.zeros(BUCKETS, np.int64))
                    sums[lang] += np.bincount(grams[inside], minlength=BUCKETS)
        for lang, counts in sums.items():
            some = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(some), pa.string()), pa.array(some), pa.array(counts[some])],
                ["lang", "bucket", "n"])

    counted = (docs.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
               .select(text_col, lang_col).mapInArrow(count, "lang string, bucket long, n long")
               .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    models = {}
    for lang, rows in counted.groupby("lang"):
        counts = np.full(BUCKETS, 0.5)
        counts[rows["bucket"]] += rows["n"]
        models[lang] = np.log(counts / counts.sum())
    return models


def _shares(likely: np.ndarray, row: np.ndarray, allowed: np.ndarray, rounds: int = 8):
    """Language shares per text and the log-likelihood of its words, with the
    languages of a text limited to ``allowed``."""
    rows, many = allowed.shape
    shares = allowed / allowed.sum(1, keepdims=True)
    for last in [*[False] * rounds, True]:
        part = shares[row] * likely
        total = part.sum(1) + 1e-300
        if last:
            return shares, np.bincount(row, np.log(total), rows)
        part /= total[:, None]
        sums = np.stack([np.bincount(row, part[:, k], rows) for k in range(many)], 1)
        shares = sums / np.maximum(sums.sum(1, keepdims=True), 1e-300)


def mixture(scores: np.ndarray, row: np.ndarray, rows: int) -> np.ndarray:
    """Language shares of each text from log-likelihoods of its words.

    Languages are added in the order of their share while the likelihood gains
    more than the penalty of half the logarithm of the number of words.
    """
    peak = scores.max(1, keepdims=True) if len(scores) else scores
    likely = np.exp(np.maximum(scores - peak, -30))
    many = scores.shape[1]
    words = np.bincount(row, minlength=rows)
    full, _ = _shares(likely, row, np.ones((rows, many)))
    rank = np.argsort(np.argsort(-full, 1, kind="stable"), 1)
    best, chosen = np.full(rows, -np.inf), np.zeros((rows, many))
    todo = np.arange(rows)
    for size in range(1, many + 1):
        place = np.full(rows, -1)
        place[todo] = np.arange(len(todo))
        own = place[row] >= 0
        shares, gain = _shares(likely[own], place[row[own]], (rank[todo] < size).astype(float))
        gain = gain - 0.5 * size * np.log(np.maximum(words[todo], 2)) * 2
        better = gain > best[todo]
        chosen[todo[better]], best[todo[better]] = shares[better], gain[better]
        todo = todo[better]
        if not len(todo):
            break
    return chosen


def identify_languages(docs: DataFrame, models: dict[str, np.ndarray], text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``lang_shares``.

    ``score`` is the share of the leading language and ``lang_shares`` maps
    each selected language to its share.  A text that is NULL or has no letter
    is ``und`` with score 0, and so is every text if no language was learned.
    """
    names = sorted(models)
    shared = docs.sparkSession.sparkContext.broadcast(
        np.stack([models[n] for n in names], 1) if names else np.zeros((BUCKETS, 0)))
    added = ["lang_pred", "score", "lang_shares"]
    rest = [c for c in docs.columns if c not in added]

    def run(batches):
        table = shared.value
        size = max(CHUNK_BYTES // max(1, len(names) // 4), 1 << 12)
        for batch in batches:
            langs, scores, kept = [], [], []
            for at, to, data, offsets in text_chunks(batch.column(text_col), size):
                rows = to - at
                if not names:
                    found = np.zeros((rows, 0))
                else:
                    data = LETTER[data]
                    starts, ends, first = words_of(data > 0, offsets)
                    row = np.repeat(np.arange(rows), np.diff(first))
                    sums = np.concatenate((np.zeros((1, len(names))), np.cumsum(table[_grams(data)], 0)))
                    found = mixture(sums[ends] - sums[starts], row, rows)
                for i, shares in enumerate(found):
                    top = int(shares.argmax()) if len(shares) else 0
                    lettered = len(shares) and shares[top] > 0
                    if lettered and not (data[offsets[i]:offsets[i + 1]] - 1 < 127).any():
                        lettered = any(map(str.isalpha, batch.column(text_col)[at + i].as_py()))
                    langs.append(names[top] if lettered else "und")
                    scores.append(min(float(shares[top]), 1.0) if lettered else 0.0)
                    kept.append([(names[k], float(shares[k])) for k in np.flatnonzero(shares > 0)]
                                if lettered else [])
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in rest), pa.array(langs, pa.string()),
                 pa.array(scores, pa.float64()), pa.array(kept, pa.map_(pa.string(), pa.float64()))],
                [*rest, *added])

    schema = with_columns(docs, rest, "lang_pred string, score double, lang_shares map<string,double>")
    return docs.select(*rest).mapInArrow(run, schema)
