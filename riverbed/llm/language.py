"""Name the language of a text with a bidirectional gated recurrent network over its bytes.

The network reads a text forwards and backwards and gives every byte a chance for each
language; a document's chances are the mean over all of its bytes.  Texts are read in
windows of ``WINDOW`` bytes, thousands of them in step, so each step is one small matrix
product however long single texts are.  The network is trained in numpy by
backpropagation through time, on a bounded number of windows of labelled documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riverbed.llm.common import fold, sample_by_label, text_bytes, with_text_columns
from riverbed.sources.tables import read_table

#: Bytes that the network reads in one go, and cells in each direction.
WINDOW, CELLS = 96, 12
#: Labelled documents that training draws windows from at most, and windows from each.
FIT_ROWS, FIT_WINDOWS = 6_000, 4

UNDETERMINED = "und"


class Direction:
    """One layer of gated cells that reads bytes in one direction.

    Gates are laid out as update, reset, candidate; all arrays have cells before rows,
    so that each gate is one contiguous block.
    """

    def __init__(self, random: np.random.Generator, cells: int = CELLS):
        self.cells = cells
        self.inputs = (random.standard_normal((3 * cells, 256)) * 0.3).astype(np.float32)
        self.states = (random.standard_normal((3 * cells, cells)) * (0.7 / cells ** 0.5)).astype(np.float32)

    def read(self, data: np.ndarray, kept: list | None = None) -> np.ndarray:
        """States (steps, cells, rows) for bytes (steps, rows); ``kept`` collects what ``learn`` needs."""
        c = self.cells
        h = np.zeros((c, data.shape[1]), np.float32)
        out = np.empty((len(data), *h.shape), np.float32)
        x, s = np.empty((2, 3 * c, data.shape[1]), np.float32)
        for t, symbols in enumerate(data):
            np.take(self.inputs, symbols, axis=1, out=x, mode="clip")
            np.matmul(self.states, h, out=s)
            gates, new = x[:2 * c], s[2 * c:]
            gates += s[:2 * c]
            gates *= 0.5  # the logistic function by way of tanh
            np.tanh(gates, out=gates)
            gates *= 0.5
            gates += 0.5
            pulled = new.copy() if kept is not None else None
            new *= gates[c:]
            new += x[2 * c:]
            np.tanh(new, out=new)
            if kept is not None:
                kept.append((h.copy(), gates[:c].copy(), gates[c:].copy(), new.copy(), pulled))
            h -= new
            h *= gates[:c]
            h += new
            out[t] = h
        return out

    def learn(self, data: np.ndarray, kept: list, slope: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Slopes of the loss by ``inputs`` and ``states``, carried back from the last step to the first."""
        by_gate = np.empty((len(data), 3 * self.cells, data.shape[1]), np.float32)
        by_state, back = np.zeros_like(self.states), np.zeros_like(slope[0])
        for t in range(len(data) - 1, -1, -1):
            h, update, reset, new, pulled = kept[t]
            back = back + slope[t]
            d_new = back * (1 - update) * (1 - new * new)
            d_update = back * (h - new) * update * (1 - update)
            d_reset = d_new * pulled * reset * (1 - reset)
            by_gate[t] = np.concatenate([d_update, d_reset, d_new])
            by_pull = np.concatenate([d_update, d_reset, d_new * reset])
            by_state += by_pull @ h.T
            back = back * update + self.states.T @ by_pull
        by_input = np.zeros_like(self.inputs)
        symbols = data.ravel()
        order = np.argsort(symbols, kind="stable")
        seen, starts = np.unique(symbols[order], return_index=True)
        by_input[:, seen] = np.add.reduceat(by_gate.transpose(0, 2, 1).reshape(len(symbols), -1)[order], starts).T
        return by_input, by_state


@dataclass
class LanguageModel:
    languages: list[str]
    forwards: Direction
    backwards: Direction
    labels: np.ndarray  # (languages, 2 * cells + 1); the last column is the bias

    def chances(self, ahead: np.ndarray, behind: np.ndarray) -> np.ndarray:
        """Each byte's chance for each language, (steps, languages, rows), from the states of both directions."""
        c = self.forwards.cells
        scores = self.labels[:, :c] @ ahead
        scores += self.labels[:, c:-1] @ behind
        scores += self.labels[:, -1:]
        np.exp(np.clip(scores, -40, 40, out=scores), out=scores)
        scores /= scores.sum(1, keepdims=True)
        return scores

    def documents(self, texts: pa.Array) -> np.ndarray:
        """Mean chance of each language over all bytes of each text; zeros for an empty text."""
        data, ends = text_bytes(texts)
        sizes = np.diff(ends)
        parts = -(-sizes // WINDOW)
        owner = np.repeat(np.arange(len(sizes)), parts)
        nth = np.arange(len(owner)) - np.repeat(np.cumsum(parts) - parts, parts)
        begin = ends[:-1][owner] + nth * WINDOW
        length = np.minimum(WINDOW, ends[1:][owner] - begin)
        total = np.zeros((len(sizes), len(self.languages)))
        for rows in np.array_split(np.argsort(length, kind="stable"), len(owner) // 2048 + 1):
            if len(rows):
                steps = np.arange(length[rows].max())[:, None]
                inside = steps < length[rows]
                windows = data[np.where(inside, begin[rows] + steps, begin[rows])]
                chances = self.chances(self.forwards.read(windows), self.backwards.read(windows[::-1])[::-1])
                if not inside.all():
                    chances *= inside[:, None]
                np.add.at(total, owner[rows], chances.sum(0).T)
        return total / np.maximum(sizes, 1)[:, None]


def train(windows: np.ndarray, languages: list[str], steps: int = 350, batch: int = 192, speed: float = 0.02) -> LanguageModel:
    """Fit the network on ``windows`` of shape (rows, bytes), each of the language at its place in ``languages``.

    Every byte is labelled with its text's language, and each language weighs the
    same however many rows it has.
    """
    names = sorted(set(languages))
    random = np.random.default_rng(11)
    model = LanguageModel(names, Direction(random), Direction(random),
                          np.zeros((len(names), 2 * CELLS + 1), np.float32))
    if len(names) < 2:
        return model
    truth = np.searchsorted(names, languages)
    members = [np.flatnonzero(truth == k) for k in range(len(names))]
    weights = [model.forwards.inputs, model.forwards.states, model.backwards.inputs, model.backwards.states, model.labels]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        rows = np.concatenate([random.choice(m, batch // len(names) + 1) for m in members])
        data = np.ascontiguousarray(windows[rows].T)
        kept_ahead, kept_behind = [], []
        ahead = model.forwards.read(data, kept_ahead)
        behind = model.backwards.read(data[::-1], kept_behind)[::-1]
        scores = model.chances(ahead, behind)
        scores[:, truth[rows], np.arange(len(rows))] -= 1
        scores /= data.size
        slope = model.labels[:, :-1].T @ scores
        states = np.concatenate([ahead, behind, np.ones_like(ahead[:, :1])], 1)
        slopes = [*model.forwards.learn(data, kept_ahead, slope[:, :CELLS]),
                  *model.backwards.learn(data[::-1], kept_behind, slope[::-1, CELLS:]),
                  (scores @ states.transpose(0, 2, 1)).sum(0)]
        size = np.sqrt(sum(float((s * s).sum()) for s in slopes))
        rate = speed * min(1, 2 * (1 - step / (steps + 1)))
        for w, s, m, v in zip(weights, slopes, first, second):
            s = s * min(1, 1 / max(size, 1e-9))
            m += 0.1 * (s - m)
            v += 0.01 * (s * s - v)
            w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    return model


def training_windows(texts: list[str | None], languages: list[str], each: int = FIT_WINDOWS) -> tuple[np.ndarray, list[str]]:
    """Cut up to ``each`` windows of equal length from evenly spaced places of each text; shorter texts repeat."""
    rows, names = [], []
    for text, language in zip(texts, languages):
        data = np.frombuffer((text or "").encode(), np.uint8)
        if len(data):
            last = max(0, len(data) - WINDOW)
            for begin in sorted({last * k // max(1, each - 1) for k in range(each)}):
                rows.append(np.resize(data[begin:begin + WINDOW], WINDOW))
                names.append(language)
    return np.array(rows, np.uint8).reshape(-1, WINDOW), names


def has_letters(text_col: str) -> Column:
    """Whether a text has any letter; false for null."""
    return F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))


def fit_documents(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", language_col: str = "lang",
                  rows: int = FIT_ROWS) -> LanguageModel:
    """Train on about ``rows`` labelled documents at most, rare languages first.  Only windows of their texts reach the driver."""
    known = labelled.where(F.col(language_col).isNotNull() & has_letters(text_col))
    size, piece = F.length(text_col), 2 * WINDOW
    places = F.array(*[(F.greatest(size - piece, F.lit(0)) * k / (FIT_WINDOWS - 1)).cast("int") + 1 for k in range(FIT_WINDOWS)])
    pieces = (sample_by_label(known, id_col, language_col, rows)
              .select(language_col, F.explode(F.array_distinct(places)).alias("at"), text_col)
              .select(language_col, F.substr(F.col(text_col), F.col("at"), F.lit(piece)).alias("piece")).toArrow())
    return train(*training_windows(pieces.column("piece").to_pylist(), pieces.column(language_col).to_pylist(), 1))


def identify(df: DataFrame, model: LanguageModel, text_col: str = "text", language_col: str = "lang_pred",
             score_col: str = "score") -> DataFrame:
    """Add the likeliest language of each whole text and its chance, from 0 to 1.

    A text that is null, empty or without any letter gets ``und`` with score 0, and so
    does every text if the model knows no language.
    Columns that have the name of a new one are replaced.
    """
    def start():
        def predict(texts: pa.Array) -> list:
            chances = model.documents(texts)
            best = chances.argmax(1) if len(model.languages) else np.zeros(len(texts), int)
            names = np.array([*model.languages, UNDETERMINED], object)
            return [pa.array(names[best], pa.string()), pa.array(np.minimum(chances.max(1, initial=0), 1.0))]

        return predict

    found = with_text_columns(df, text_col, [T.StructField(language_col, T.StringType()),
                                             T.StructField(score_col, T.DoubleType())], start)
    lettered = has_letters(text_col)
    return found.withColumns({language_col: F.when(lettered, F.col(language_col)).otherwise(UNDETERMINED),
                              score_col: F.when(lettered, F.col(score_col)).otherwise(0.0)})


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name the language of every document by a network that learns from three of four folds."""
    documents = read_table(spark, tables_dir, "documents")
    model = fit_documents(documents.where(fold("doc_id", 4) != 2).select("doc_id", "text", "lang"))
    return identify(documents.select("doc_id", "text"), model).select(
        "doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score")
