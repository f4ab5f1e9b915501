"""Quality rules: a linear-chain conditional random field labels the lines of
a text as content or boilerplate, and the share of content decides whether the
text stays.  Fixed rules on length and repetition come first.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aqspark.llm.text_arrays import WHITE_SPACE, SpanHasher, text_chunks, windows_of, with_columns, words_of

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True
N_FEATURES = 13


def _per_row(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between consecutive offsets."""
    sums = np.concatenate(([0], np.cumsum(values, dtype=np.int64)))
    return sums[offsets[1:]] - sums[offsets[:-1]]


def _line_features(data, starts, ends, sizes, word_chars, seen_before, words_in_line, upper_words):
    """A row of numbers in 0..1 for each line, the last one constant."""
    def share(table):
        sums = np.concatenate(([0], np.cumsum(table[data], dtype=np.int64)))
        return (sums[ends] - sums[starts]) / np.maximum(ends - starts, 1)

    kinds = np.zeros((6, 256), bool)
    kinds[0][list(b"#*$%&|<>")] = True
    kinds[1][48:58] = True
    kinds[2][list(b"!?")] = True
    kinds[3][list(b".,;:")] = True
    kinds[4][65:91] = True
    kinds[5][list(b"{}[]()=_/\\\\\"'@+~^`")] = True
    shares = [np.minimum(4 * share(k), 1) for k in kinds]
    many = np.maximum(words_in_line, 1)
    return np.stack([*shares, seen_before, np.minimum(words_in_line / 20, 1), words_in_line < 3,
                     np.minimum(word_chars / many / 12, 1), upper_words / many,
                     np.minimum(sizes / 400, 1), np.ones(len(starts))], 1).astype(np.float64)


def line_table(column: pa.Array):
    """Yield (first row, row measures as a dict, row, bytes and features of each
    line) for runs of rows; only lines with a word count."""
    for at, to, data, offsets in text_chunks(column):
        is_word = ~WHITE_SPACE[data]
        starts, ends, first = words_of(is_word, offsets)
        rows = to - at
        chars = is_word & ((data & 0xC0) != 0x80)
        # Five-word windows that a text holds twice or more.
        begin = windows_of(first, 5)
        row = np.searchsorted(first, begin, side="right") - 1
        hasher = SpanHasher(SpanHasher(data)(starts, ends))
        keys = hasher(begin, begin + 5) ^ (row.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
        _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
        again = begin[counts[inverse] > 1]
        steps = np.zeros(len(starts) + 6, np.int64)
        np.add.at(steps, again, 1)
        np.add.at(steps, again + 5, -1)
        repeated = np.cumsum(steps)[:len(starts)] > 0

        line_starts, line_ends, line_first = words_of(data != 10, offsets)
        line_words = np.searchsorted(starts, line_ends) - np.searchsorted(starts, line_starts)
        with_word = line_words > 0
        line_row = np.searchsorted(line_first, np.arange(len(line_starts)), side="right") - 1
        line_starts, line_ends, line_row, line_words = (
            x[with_word] for x in (line_starts, line_ends, line_row, line_words))
        keys = SpanHasher(data)(line_starts, line_ends) ^ (
            line_row.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
        _, where = np.unique(keys, return_index=True)
        seen = np.ones(len(keys), bool)
        seen[where] = False

        char_sums = np.concatenate(([0], np.cumsum(chars, dtype=np.int64)))
        letters = (data >= 65) & (data <= 90)
        capital = np.concatenate(([0], np.cumsum(letters, dtype=np.int64)))
        shouted = np.concatenate(([0], np.cumsum(
            2 * (capital[ends] - capital[starts]) > char_sums[ends] - char_sums[starts])))
        word_at = np.searchsorted(starts, line_starts)
        features = _line_features(
            data, line_starts, line_ends, line_ends - line_starts,
            char_sums[line_ends] - char_sums[line_starts], seen, line_words,
            shouted[word_at + line_words] - shouted[word_at])
        yield at, {
            "n_words": np.diff(first), "word_chars": _per_row(chars, offsets),
            "n_symbols": _per_row(SYMBOLS[data], offsets),
            "n_dup_lines": np.bincount(line_row[seen], minlength=rows),
            "n_repeat_words": _per_row(repeated, first),
        }, line_row, line_ends - line_starts, features


class LineModel:
    """A two-state linear-chain conditional random field (1: content)."""

    def __init__(self, emission: np.ndarray | None = None, transition: np.ndarray | None = None):
        self.emission = np.zeros((N_FEATURES, 2)) if emission is None else emission
        self.transition = np.zeros((2, 2)) if transition is None else transition

    def fit(self, sequences: list[tuple[np.ndarray, np.ndarray]], rounds: int = 150,
            rate: float = 1.0, momentum: float = 0.9, shrink: float = 1e-4) -> LineModel:
        """Climb the conditional log-likelihood of (features, labels) pairs;
        expected counts come from forward and backward sums.  Sequences are
        padded and handled together, so callers cut them to a bounded length."""
        longest = max(len(y) for _, y in sequences)
        x = np.zeros((len(sequences), longest, N_FEATURES))
        y = np.zeros((len(sequences), longest), np.int64)
        real = np.zeros((len(sequences), longest), bool)
        for i, (features, labels) in enumerate(sequences):
            x[i, :len(labels)], y[i, :len(labels)], real[i, :len(labels)] = features, labels, True
        truth = np.eye(2)[y] * real[..., None]
        pairs = real[:, 1:, None, None] * truth[:, :-1, :, None] * truth[:, 1:, None, :]
        total, moves = real.sum(), [np.zeros_like(self.emission), np.zeros_like(self.transition)]
        for _ in range(rounds):
            score = (x @ self.emission) * real[..., None]
            forward, backward = score.copy(), np.zeros_like(score)
            for t in range(1, longest):
                step = np.logaddexp.reduce(forward[:, t - 1, :, None] + self.transition, 1) + score[:, t]
                forward[:, t] = np.where(real[:, t, None], step, forward[:, t - 1])
            for t in range(longest - 2, -1, -1):
                step = np.logaddexp.reduce(
                    self.transition + (score[:, t + 1] + backward[:, t + 1])[:, None, :], 2)
                backward[:, t] = np.where(real[:, t + 1, None], step, 0)
            norm = np.logaddexp.reduce(forward[:, -1], 1)
            belief = np.exp(forward + backward - norm[:, None, None]) * real[..., None]
            both = np.exp(forward[:, :-1, :, None] + self.transition
                          + (score + backward)[:, 1:, None, :]
                          - norm[:, None, None, None]) * real[:, 1:, None, None]
            slopes = (np.einsum("stf,stk->fk", x, truth - belief), (pairs - both).sum((0, 1)))
            for weights, move, slope in zip((self.emission, self.transition), moves, slopes, strict=True):
                move *= momentum
                move += slope / total - shrink * weights
                weights += rate * move
        return self

    def label(self, features: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Viterbi labels of lines; ``rows`` (ascending) tells their texts."""
        if not len(rows):
            return np.zeros(0, np.int64)
        score = features @ self.emission
        gain = (score[:, 1] - score[:, 0]).tolist()
        (t00, t01), (t10, t11) = self.transition.tolist()
        fresh = np.concatenate(([True], rows[1:] != rows[:-1])).tolist()
        back, lead = [], 0.0  # lead: best path ending in content over the other
        for new, g in zip(fresh, gain, strict=True):
            if new:
                back.append((0, 1))
                lead = g
            else:
                to_0, to_1 = lead + t10 > t00, lead + t11 > t01
                back.append((int(to_0), int(to_1)))
                lead = g + max(t01, lead + t11) - max(t00, lead + t10)
            # The lead after each line settles the label if the text ends here.
            back[-1] = (*back[-1], int(lead >= 0))
        labels = np.zeros(len(rows), np.int64)
        state, after = 0, True
        for i in range(len(rows) - 1, -1, -1):
            state = back[i][2] if after else state
            labels[i] = state
            after = fresh[i]
            state = back[i][state]
        return labels


def label_lines(sequences: list[tuple[np.ndarray, np.ndarray]],
                sure: float = 1.0) -> list[tuple[np.ndarray, np.ndarray]]:
    """Give lines labels of their own, from those of their texts.

    A model that sees each line alone learns what lines of good and of bad texts
    look like.  A line on which it contradicts its text by log-odds of ``sure``
    takes the other label; all others keep that of the text.
    """
    lines = [(x[i:i + 1], y[i:i + 1]) for x, y in sequences for i in range(len(y))]
    alone = LineModel().fit(lines)
    odds = [x @ (alone.emission[:, 1] - alone.emission[:, 0]) for x, _ in sequences]
    return [(x, np.where(np.abs(o) > sure, o > 0, y).astype(np.int64)) for (x, y), o in zip(sequences, odds, strict=True)]


def fit_line_model(docs: DataFrame, labels: DataFrame, max_texts: int = 1500, max_lines: int = 60,
                   id_col: str = "doc_id", text_col: str = "text") -> LineModel:
    """Fit on at most ``max_texts`` labelled texts of each quality, taken in
    the order of a hash of their ids.  The lines of a good text count as
    content and those of a bad one as boilerplate, unless they look clearly
    like the other kind (``label_lines``); texts longer than ``max_lines`` lines
    count with their lines in pieces of that length.  Without both kinds the model is neutral and
    keeps every text."""
    chosen = labels.where("quality in (0, 1)").groupBy(id_col).agg(F.max("quality").alias("quality"))
    chosen = F.broadcast(chosen.where("quality = 0").orderBy(F.xxhash64(id_col), id_col).limit(max_texts)
                         .union(chosen.where("quality = 1").orderBy(F.xxhash64(id_col), id_col)
                                .limit(max_texts)))

    def lines(batches):
        for batch in batches:
            quality = batch.column(1).to_numpy()
            for at, _, row, _, features in line_table(batch.column(0)):
                for r in np.unique(row):
                    own = features[row == r]
                    for i in range(0, len(own), max_lines):
                        piece = own[i:i + max_lines]
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([int(quality[at + r])], pa.int64()),
                             pa.array([piece.astype(np.float32).tobytes()], pa.binary())],
                            ["quality", "features"])

    found = (docs.select(id_col, text_col).join(chosen, id_col).select(text_col, "quality")
             .mapInArrow(lines, "quality long, features binary").toPandas())
    sequences = []
    for quality, packed in sorted(zip(found["quality"], map(bytes, found["features"]), strict=True)):
        features = np.frombuffer(packed, np.float32).reshape(-1, N_FEATURES).astype(np.float64)
        sequences.append((features, np.full(len(features), quality)))
    if len({y[0] for _, y in sequences}) < 2:
        return LineModel(emission=np.outer(np.eye(N_FEATURES)[-1], [0.0, 1.0]))
    return LineModel().fit(label_lines(sequences))


MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def judge_quality(docs: DataFrame, model: LineModel, min_words: int = 10, max_repeat_percent: int = 20,
                  min_content: float = 0.5, text_col: str = "text") -> DataFrame:
    """``docs`` with its measures, ``base_failed``, ``content_share`` and ``kept``.

    Columns of ``docs`` that carry a name of the result are replaced.  A text
    that is NULL or has no word fails the base rules.  ``content_share`` is the
    share of the text's words-bearing lines, weighted by bytes, that the model
    labels as content.
    """
    broadcast = docs.sparkSession.sparkContext.broadcast((model.emission, model.transition))
    added = [*MEASURES, "base_failed", "content_share", "kept"]
    rest = [c for c in docs.columns if c not in added]

    def run(batches):
        lines = LineModel(*broadcast.value)
        for batch in batches:
            parts = []
            for _, sums, row, size, features in line_table(batch.column(text_col)):
                rows = len(sums["n_words"])
                content = lines.label(features, row)
                share = (np.bincount(row, size * content, rows)
                         / np.maximum(np.bincount(row, size, rows), 1))
                failed = ((sums["n_words"] < min_words)
                          | (100 * sums["n_repeat_words"] > max_repeat_percent * sums["n_words"]))
                parts.append([*(sums[m] for m in MEASURES), failed, share,
                              ~failed & (share >= min_content)])
            if parts:
                columns = [np.concatenate(c) for c in zip(*parts, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c) for c in rest), *map(pa.array, columns)],
                    [*rest, *added])

    schema = with_columns(docs, rest, ", ".join(f"{m} long" for m in MEASURES)
                          + ", base_failed boolean, content_share double, kept boolean")
    return docs.select(*rest).mapInArrow(run, schema)
