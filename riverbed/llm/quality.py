"""Rank documents by quality with a Bradley-Terry model learnt from preference pairs.

A pair says that one document is better than another.  Each document's strength is
linear in a few figures of its text, so the chance that it wins is the logistic
function of the difference of two feature rows times the weights; those are fitted by
logistic loss.  A quantile of the strengths then parts good documents from bad ones.

Fitting sees every labelled row and every pair of a good and a bad one: the rows are counted by
label and strength, and the pairs of those counts stand for all pairs.  Scoring is row by row and reads whole texts.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riverbed.llm.common import fold, saved, text_bytes, with_text_columns
from riverbed.sources.tables import read_table

#: Rows whose strengths differ by less than one part in this many are paired at their mean strength.
CELLS = 32
#: Strengths further from the middle than this are counted together: a pair with such a row is as good as decided.
FAR = 32
#: A document exactly at the strength that parts good from bad gets this score.
THRESHOLD_SCORE = 0.7

FEATURES = ["log_words", "upper", "digits", "punctuation", "symbols", "spaces", "other_bytes",
            "distinct_words", "repeated_next", "distinct_pairs", "word_bytes", "symbol_ends"]


def _byte_groups() -> np.ndarray:
    """For each byte, the bit of its group: capitals, digits, punctuation, symbols, white space, beyond ASCII."""
    groups = np.zeros(256, np.uint8)
    for bit, members in enumerate((b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:?!'\"()-", b"#$%&*+/<=>@[\\]^_`{|}~",
                                   b" \t\n\v\f\r", bytes(range(128, 256)))):
        groups[np.frombuffer(members, np.uint8)] = 1 << bit
    return groups


def text_features(texts: pa.Array) -> np.ndarray:
    """One row of ``FEATURES`` per text.  Shares are of bytes or words; an empty or null text gives zeros."""
    data, ends = text_bytes(texts)
    size = np.diff(ends)
    out = np.zeros((len(size), len(FEATURES)))
    groups = _byte_groups()[data]
    for bit in range(6):
        total = np.concatenate([[0], np.cumsum(groups == 1 << bit)])
        out[:, 1 + bit] = (total[ends[1:]] - total[ends[:-1]]) / np.maximum(size, 1)
    for row, text in zip(out, texts.to_pylist()):
        words = text.split() if text else ()
        if words:
            n = len(words)
            pairs = set(pairwise(words))
            row[0] = math.log1p(n)
            row[7] = len(set(words)) / n
            row[8] = sum(map(str.__eq__, words, words[1:])) / n
            row[9] = (len(pairs) + 1) / n
            row[11] = sum(not (w[-1].isalnum() or w[-2:][0].isalnum()) for w in words) / n
    out[:, 10] = np.where(out[:, 0] > 0, size / np.maximum(np.expm1(out[:, 0]), 1) / 10, 0)
    return out


@dataclass
class QualityModel:
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    threshold: float

    def strength(self, features: np.ndarray) -> np.ndarray:
        x = np.clip((features - self.mean) / self.scale, -8, 8)
        return np.hstack([x, x * x]) @ self.weights

    def score(self, features: np.ndarray) -> np.ndarray:
        """The chance to win against a document at the threshold, moved so that an even chance reads ``THRESHOLD_SCORE``."""
        shift = math.log(THRESHOLD_SCORE / (1 - THRESHOLD_SCORE))
        return 1 / (1 + np.exp(-np.clip(self.strength(features) - self.threshold + shift, -30, 30)))


def pair_loss(counts: np.ndarray, sums: np.ndarray, good: np.ndarray, weights: np.ndarray, decay: float) -> tuple[float, np.ndarray]:
    """The mean logistic loss over all pairs of a good and a bad row, and its slope.

    Each entry stands for ``counts`` rows of one label whose strengths are nearly equal; ``sums`` adds up their figures.
    """
    strength = sums @ weights / counts
    share = counts / np.where(good, counts[good].sum(), counts[~good].sum())
    lead = strength[good][:, None] - strength[~good][None, :]
    both = share[good][:, None] * share[~good][None, :]
    lost = both / (1 + np.exp(np.clip(lead, -500, 500)))
    pull = np.zeros(len(counts))
    pull[good], pull[~good] = -lost.sum(1), lost.sum(0)
    return float((both * np.logaddexp(0, -lead)).sum() + decay / 2 * weights @ weights), (pull / counts) @ sums + decay * weights


def minimise(loss: Callable[[np.ndarray], tuple[float, np.ndarray]], width: int, steps: int = 60, least: float = 1e-4) -> np.ndarray:
    """Minimise a smooth convex function by L-BFGS, until a step gains less than the part ``least`` of its value at 0."""
    at = np.zeros(width)
    value, slope = loss(at)
    least *= value
    moves: list[tuple[np.ndarray, np.ndarray]] = []
    for _ in range(steps):
        way, used = -slope, []
        for move, turn in reversed(moves):
            part = move @ way / (move @ turn)
            way = way - part * turn
            used.append(part)
        way = way * (moves[-1][0] @ moves[-1][1] / (moves[-1][1] @ moves[-1][1]) if moves else 1 / max(1.0, np.linalg.norm(slope)))
        for (move, turn), part in zip(moves, reversed(used)):
            way = way + (part - turn @ way / (move @ turn)) * move
        length = 1.0
        while (found := loss(at + length * way))[0] > value + 1e-4 * length * (slope @ way):
            length /= 4
            if length < 1e-4:
                return at
        move, turn, gain = length * way, found[1] - slope, value - found[0]
        at, (value, slope) = at + move, found
        if move @ turn > 0:
            moves = [*moves[-9:], (move, turn)]
        if gain < least:
            break
    return at


def value_at(df: DataFrame, column: str, place: int) -> float:
    """The value at ``place`` (from 0) of a column in ascending order, found by counting, so that no task holds the column."""
    low, high = df.agg(F.min(column), F.max(column)).first()
    while low < high:
        cell = F.least(F.floor((F.col(column) - low) / ((high - low) / 1000)), F.lit(999))
        cells = (df.where(F.col(column).between(low, high)).groupBy(cell.alias("cell"))
                 .agg(F.count("*").alias("n"), F.min(column).alias("low"), F.max(column).alias("high")).collect())
        for found in sorted(cells):
            if place < found.n:
                low, high = found.low, found.high
                break
            place -= found.n
    return low


def fit(rows: DataFrame, label_col: str = "quality", decay: float = 1e-3) -> QualityModel:
    """Fit the weights on all pairs of a good and a bad row with ``features``, and place the threshold.

    ``rows`` is read once for each step.  With no pair to learn from (one label only, or no rows) all strengths
    are 0 and the threshold accepts or rejects everything, as the labels seen say.
    """
    width, good = len(FEATURES), F.col(label_col).cast("boolean")
    feature = [F.col("features")[k] for k in range(width)]
    n_good, n_bad, *moments = rows.agg(F.count_if(good), F.count_if(~good), *map(F.avg, feature), *map(F.stddev_pop, feature)).first()
    if not n_good or not n_bad:
        return QualityModel(np.zeros(width), np.ones(width), np.zeros(2 * width), 1.0 if n_bad or not n_good else -1.0)
    model = QualityModel(np.array(moments[:width]), np.array(moments[width:]) + 1e-6, np.zeros(2 * width), 0.0)
    x = [F.greatest(F.lit(-8.0), F.least(F.lit(8.0), (f - float(m)) / float(s))) for f, m, s in zip(feature, model.mean, model.scale)]
    x = rows.select(good.alias("good"), *[c.alias(f"x{k}") for k, c in enumerate(x)])
    figures = [F.col(f"x{k}") for k in range(width)] + [F.col(f"x{k}") * F.col(f"x{k}") for k in range(width)]

    def strength(weights: np.ndarray) -> Column:
        return sum((f * float(w) for f, w in zip(figures, weights)), F.lit(0.0))

    def loss(weights: np.ndarray) -> tuple[float, np.ndarray]:
        middle = float(weights[width:].sum())  # squares of standardised figures are 1 on average
        cell = F.floor(F.greatest(F.lit(-FAR), F.least(F.lit(FAR), strength(weights) - middle)) * CELLS)
        cells = x.groupBy("good", cell.alias("cell")).agg(F.count("*"), *map(F.sum, figures)).toPandas().to_numpy(float)
        return pair_loss(cells[:, 2], cells[:, 3:], cells[:, 0] == 1, weights, decay)

    model.weights = minimise(loss, 2 * width)
    ranked = x.select(strength(model.weights).alias("strength"))
    below = value_at(ranked, "strength", n_bad - 1)  # as many fall below the threshold as are labelled bad
    model.threshold = (below + value_at(ranked, "strength", n_bad)) / 2
    return model


def with_features(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the row of ``FEATURES`` of each whole text as the array ``features``."""
    field = T.StructField("features", T.ArrayType(T.DoubleType()))
    return with_text_columns(df, text_col, [field], lambda: lambda texts: [_lists(text_features(texts))])


def fit_documents(labelled: DataFrame, text_col: str = "text", label_col: str = "quality") -> QualityModel:
    """Fit on all labelled documents.  Only sums of their features reach the driver."""
    known = labelled.where(F.col(label_col).isNotNull()).select(text_col, label_col)
    return fit(saved(with_features(known, text_col).select("features", label_col), "quality-features"), label_col)


def _lists(table: np.ndarray) -> pa.Array:
    ends = np.arange(len(table) + 1, dtype=np.int32) * table.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(table.ravel()))


def score_quality(df: DataFrame, model: QualityModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """Add a score from 0 to 1; ``THRESHOLD_SCORE`` or more counts as good.

    Empty and null texts have features too (zeros) and so a score.  A column named ``score_col`` is replaced.
    """
    def start() -> Callable:
        return lambda texts: [pa.array(model.score(text_features(texts)))]

    return with_text_columns(df, text_col, [T.StructField(score_col, T.DoubleType())], start)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document by a model that learns from three of four folds of the labelled ones."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "quality")
    labels = labels.where((fold("doc_id", 4) != 2) & F.col("quality").isNotNull())
    # Features are taken before the join, so that no text is moved.
    features = with_features(documents.where(fold("doc_id", 4) != 2)).select("doc_id", "features")
    model = fit(saved(features.join(labels, "doc_id").select("features", "quality"), "quality-features"))
    return score_quality(documents, model).select(
        "doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD_SCORE).cast("int").alias("predicted"))
