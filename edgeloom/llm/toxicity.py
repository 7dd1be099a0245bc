"""Toxicity of a text, from a bidirectional recurrent network over overlapping windows of words.

A word enters the network as two learned vectors: one of the word itself and the mean of those
of its character trigrams, so that unseen forms of a known stem count too. The states of a
window are pooled by attention into one score, and a document's score is that of its worst
window. Windows of ``WINDOW`` words start every ``STRIDE`` words and cover whole texts.

The network learns from document labels alone: at first from random windows of each document,
then from the window that scores highest. It is trained on the driver on at most
``per_label`` texts of each label, none longer than ``LONGEST`` characters.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeloom.llm.labelled import sample_by_id, with_scores
from edgeloom.llm.recurrent import PAD, Adam, back_direction, init_direction, run_direction
from edgeloom.llm.text_arrays import NOT_ALPHANUMERIC, TextSlice, split_words, text_slices

HIDDEN, WORD_SIZE, CHAR_SIZE = 8, 4, 8
WORD_CODES, CHAR_CODES = 4096, 8192
WINDOW, STRIDE, SIDE_BY_SIDE = 32, 24, 2048
LONGEST = 20_000
#: Score from which a document counts as toxic.
THRESHOLD = 0.3

_FOLD = np.arange(256, dtype=np.int64)
_FOLD[65:91] += 32


@dataclass
class WordTable:
    """Distinct words of a slice as codes, and every window as rows of that table."""

    words: np.ndarray  # code of each distinct word
    chars: np.ndarray  # trigram codes of all distinct words, after one another
    char_starts: np.ndarray
    hashes: np.ndarray  # of each distinct word
    windows: np.ndarray  # (WINDOW, n) distinct word at each step; one past the last for padding
    doc: np.ndarray  # text of each window


def word_table(part: TextSlice) -> WordTable:
    """Splits a slice into words and lays out its windows; texts without words have none."""
    found = split_words(part, NOT_ALPHANUMERIC)
    distinct, first, inverse = np.unique(found.hashes, return_index=True, return_inverse=True)
    starts, ends = found.starts[first], found.ends[first]
    length = ends - starts
    char_starts = np.cumsum(length) - length
    at = np.arange(int(length.sum())) + np.repeat(starts - char_starts, length)
    letters = _FOLD[part.data[at]] if len(at) else np.zeros(0, np.int64)
    before, after = np.roll(letters, 1), np.roll(letters, -1)
    before[char_starts] = 0
    after[char_starts + length - 1] = 0
    chars = (before * 961 + letters * 31 + after * 7919) % CHAR_CODES
    count = np.diff(found.bounds)
    windows = np.where(count > 0, 1 + np.maximum(0, -(-(count - WINDOW) // STRIDE)), 0)
    doc = np.repeat(np.arange(len(count)), windows)
    k = np.arange(len(doc)) - np.repeat(np.cumsum(windows) - windows, windows)
    place = found.bounds[doc] + k * STRIDE + np.arange(WINDOW)[:, None]
    inside = place < found.bounds[doc + 1]
    rows = np.where(inside, inverse[np.minimum(place, len(inverse) - 1)], len(distinct)) if len(doc) else place
    return WordTable((distinct % np.uint64(WORD_CODES)).astype(np.int64), chars, char_starts, distinct, rows, doc)


@dataclass
class ToxicityModel:
    """The network's weights, or without them the share of toxic texts as every text's score."""

    weights: dict[str, np.ndarray]
    share: float = 0.0

    def vectors(self, table: WordTable) -> np.ndarray:
        """Input vector of every distinct word, (WORD_SIZE + CHAR_SIZE, words)."""
        if not len(table.words):
            return np.zeros((WORD_SIZE + CHAR_SIZE, 0), np.float32)
        length = np.diff(np.append(table.char_starts, len(table.chars)))
        chars = np.add.reduceat(self.weights["chars"][table.chars], table.char_starts) / length[:, None]
        return np.concatenate([self.weights["words"][table.words], chars], axis=1).T.astype(np.float32)

    def windows(self, vectors: np.ndarray, rows: np.ndarray, trace: dict | None = None) -> np.ndarray:
        """Log odds of windows, given as (WINDOW, n) columns of ``vectors``."""
        w, (steps, n), states = self.weights, rows.shape, []
        for side in ("f", "b"):
            pad = np.zeros((3 * HIDDEN, 1), np.float32)
            pad[:HIDDEN] = PAD
            table = np.concatenate([w[side + "W"] @ vectors + w[side + "b"], pad], axis=1)
            seen = [] if trace is not None else None
            states.append(run_direction(lambda t: table.take(rows[t], axis=1, mode="clip"), steps,
                                        w[side + "U"], n, side == "b", seen))
            if trace is not None:
                trace[side] = seen
        h = np.concatenate(states, axis=1)
        focus = (w["a"] @ h)[:, 0]
        focus[rows == vectors.shape[1]] = -30
        focus = np.exp(focus - focus.max(axis=0))
        focus /= focus.sum(axis=0)
        pooled = np.einsum("tn,thn->hn", focus, h)
        if trace is not None:
            trace.update(h=h, focus=focus, pooled=pooled)
        return (w["o"] @ pooled)[0] + w["c"][0, 0]

    def documents(self, texts: pa.Array) -> np.ndarray:
        """Score of each text between 0 and 1: that of its worst window, 0 without words."""
        if not self.weights:
            return np.full(len(texts), self.share)
        best = np.full(len(texts), -np.inf)
        for part in text_slices(texts):
            table = word_table(part)
            vectors = self.vectors(table)
            for i in range(0, len(table.doc), SIDE_BY_SIDE):
                own = slice(i, i + SIDE_BY_SIDE)
                odds = self.windows(vectors, table.windows[:, own])
                np.maximum.at(best, part.first + table.doc[own], odds)
        return 1 / (1 + np.exp(-np.clip(best, -60, 60))) * np.isfinite(best)


def _gradients(model: ToxicityModel, table: WordTable, rows: np.ndarray, target: np.ndarray,
               weight: np.ndarray) -> dict[str, np.ndarray]:
    """Gradients of the weighted cross entropy of some windows."""
    w, trace = model.weights, {}
    vectors = model.vectors(table)
    odds = model.windows(vectors, rows, trace)
    d = ((1 / (1 + np.exp(-np.clip(odds, -30, 30))) - target) * weight / len(target)).astype(np.float32)
    h, focus, pooled = trace["h"], trace["focus"], trace["pooled"]
    grads = {"o": (pooled @ d)[None], "c": d.sum().reshape(1, 1)}
    d_pooled = w["o"].T * d
    d_focus = np.einsum("hn,thn->tn", d_pooled, h)
    d_focus = focus * (d_focus - (focus * d_focus).sum(axis=0))
    grads["a"] = np.einsum("tn,thn->h", d_focus, h)[None]
    dh = focus[:, None, :] * d_pooled + w["a"].T * d_focus[:, None, :]
    d_vectors = np.zeros((len(table.words) + 1, WORD_SIZE + CHAR_SIZE), np.float32)
    for i, side in enumerate(("f", "b")):
        dx, grads[side + "U"] = back_direction(dh[:, i * HIDDEN : (i + 1) * HIDDEN], w[side + "U"], trace[side])
        flat = dx.transpose(1, 0, 2).reshape(3 * HIDDEN, -1)
        by_word = np.stack([np.bincount(rows.ravel(), x, len(table.words) + 1) for x in flat]).astype(np.float32)
        by_word[:, -1] = 0
        grads[side + "W"] = by_word[:, :-1] @ vectors.T
        grads[side + "b"] = by_word.sum(axis=1, keepdims=True)
        d_vectors += by_word.T @ w[side + "W"]
    d_vectors = d_vectors[:-1]
    length = np.diff(np.append(table.char_starts, len(table.chars)))
    of_char = np.repeat(np.arange(len(length)), length)
    spread = lambda codes, values, n: np.stack([np.bincount(codes, v, n) for v in values.T], 1).astype(np.float32)
    grads["words"] = spread(table.words, d_vectors[:, :WORD_SIZE], WORD_CODES)
    grads["chars"] = spread(table.chars, (d_vectors[:, WORD_SIZE:] / length[:, None])[of_char], CHAR_CODES)
    return grads


def training_table(texts: list[str]) -> WordTable:
    """The word table of all texts together, built slice by slice."""
    column = pa.array(texts, pa.large_string())
    parts = [(part.first, word_table(part)) for part in text_slices(column)]
    tables = [table for _, table in parts]
    every = lambda name: np.concatenate([getattr(table, name) for table in tables])
    before = np.cumsum([0, *(len(table.words) for table in tables)])
    chars_before = np.cumsum([0, *(len(table.chars) for table in tables)])
    starts = np.concatenate([table.char_starts + at for table, at in zip(tables, chars_before, strict=False)])
    distinct, first, place = np.unique(every("hashes"), return_index=True, return_inverse=True)
    place = np.append(place, len(distinct)).astype(np.int32)  # the last one is for padding
    rows = [place[np.where(table.windows == len(table.words), -1, table.windows + at)]
            for table, at in zip(tables, before, strict=False)]
    doc = np.concatenate([table.doc + at for at, table in parts])
    joined = WordTable(every("words"), every("chars"), starts, every("hashes"), rows[0], doc)
    return _part(joined, first, np.concatenate(rows, axis=1))[0]


def train_toxicity_model(texts: list[str], toxic: list[int], rounds: int = 240, seed: int = 7) -> ToxicityModel:
    """Fits the network on whole texts and their labels."""
    toxic = np.array(toxic, dtype=np.float32)
    if len(set(toxic)) < 2:
        return ToxicityModel({}, float(toxic.mean()) if len(toxic) else 0.0)
    rng = np.random.default_rng(seed)
    table = training_table(texts)
    weights = {
        "words": (rng.standard_normal((WORD_CODES, WORD_SIZE)) * 0.1).astype(np.float32),
        "chars": (rng.standard_normal((CHAR_CODES, CHAR_SIZE)) * 0.5).astype(np.float32),
        "a": (rng.standard_normal((1, 2 * HIDDEN)) * 0.3).astype(np.float32),
        "o": (rng.standard_normal((1, 2 * HIDDEN)) * 0.3).astype(np.float32),
        "c": np.full((1, 1), -1, np.float32),
    }
    for side in ("f", "b"):
        weights |= {side + k: v for k, v in init_direction(rng, WORD_SIZE + CHAR_SIZE, HIDDEN).items()}
    model, adam = ToxicityModel(weights), Adam(weights, 0.02)
    yes, no = (np.flatnonzero(toxic[table.doc] == x) for x in (1, 0))
    if not len(yes) or not len(no):
        return ToxicityModel({}, float(toxic.mean()))
    for k in range(rounds):
        adam.rate = 0.02 * (1 - k / rounds) + 0.0005
        if k >= rounds // 4 and k % (rounds // 12) == 0:
            vectors = model.vectors(table)
            odds = np.concatenate([model.windows(vectors, table.windows[:, i : i + SIDE_BY_SIDE])
                                   for i in range(0, len(table.doc), SIDE_BY_SIDE)])
            order = np.lexsort((odds, table.doc))
            worst = order[np.append(np.diff(table.doc[order]) > 0, True)]
            yes, hard = (worst[toxic[table.doc[worst]] == x] for x in (1, 0))
            hard = hard[np.argsort(-odds[hard])[: max(64, len(hard) // 4)]]
            no = np.concatenate([np.flatnonzero(toxic[table.doc] == 0), np.repeat(hard, 8)])
        pick = np.concatenate([rng.choice(yes, 192), rng.choice(no, 320)])
        rows = table.windows[:, pick]
        used, inverse = np.unique(rows, return_inverse=True)
        adam.step(_gradients(model, *_part(table, used, inverse.reshape(rows.shape)), toxic[table.doc[pick]],
                             np.ones(len(pick), np.float32)))
    return model


def _part(table: WordTable, used: np.ndarray, rows: np.ndarray) -> tuple[WordTable, np.ndarray]:
    """The table cut down to the words in ``used``, which may end with the padding word."""
    words = used[used < len(table.words)]
    length = np.diff(np.append(table.char_starts, len(table.chars)))[words]
    starts = np.cumsum(length) - length
    at = np.arange(int(length.sum())) + np.repeat(table.char_starts[words] - starts, length)
    return WordTable(table.words[words], table.chars[at], starts, table.hashes[words], rows, table.doc), rows


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, per_label: int = 2000, seed: int = 7) -> ToxicityModel:
    """Trains on at most ``per_label`` texts of each label.

    ``docs`` has ``doc_id`` and ``text``, and ``labels`` has ``doc_id`` and ``toxic`` (0 or 1).
    """
    known = labels.where(F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    rows = sample_by_id(docs, known, "toxic", per_label, seed, LONGEST)
    return train_toxicity_model([r["text"] for r in rows], [r["toxic"] for r in rows], seed=seed)


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on).

    Null and empty texts, and texts without a letter or digit, score 0. A model that was
    fitted without examples of both labels gives every text the share of toxic ones.
    """

    def score(texts: pa.Array) -> list[pa.Array]:
        found = model.documents(texts)
        return [pa.array(found, pa.float64()), pa.array((found >= threshold).astype(np.int32))]

    return with_scores(docs, "score double, predicted int", score)


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, with all their columns as they were."""
    score = lambda texts: [pa.array(model.documents(texts) >= threshold)]
    return with_scores(docs, "_toxic boolean", score).where("NOT _toxic").select(*[F.col(f"`{c}`") for c in docs.columns])
