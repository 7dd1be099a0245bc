"""Language of a text, from a bidirectional recurrent network over its bytes.

Every byte gets a probability for each language; a document's probabilities are their mean.
Whole texts are read, in pieces of equal length with the state starting afresh in each, so all
pieces of many documents run through the network side by side. The network is trained on the
driver on a bounded sample (``per_language`` texts of each language, one excerpt of
``EXCERPT`` characters each) and is a few kilobytes large.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeloom.llm.labelled import bounded_sample, with_scores
from edgeloom.llm.recurrent import PAD, Adam, back_direction, init_direction, run_direction
from edgeloom.llm.text_arrays import text_slices

HIDDEN = 8
#: Bytes in a piece, and pieces that run side by side.
PIECE, SIDE_BY_SIDE = 96, 2048
EXCERPT = 600
#: Code of the padding behind a piece.
PAD_CODE = 256

UNDETERMINED = "und"


@dataclass
class LanguageModel:
    """``languages`` in code point order and the network's weights (empty without languages)."""

    languages: list[str]
    weights: dict[str, np.ndarray]

    def positions(self, codes: np.ndarray, trace: dict | None = None) -> np.ndarray:
        """Language probabilities of every position: (steps, languages, n) for (steps, n) codes."""
        w, (steps, n) = self.weights, codes.shape
        out = np.broadcast_to(w["c"], (steps, len(self.languages), n))
        for side in ("f", "b"):
            table = np.concatenate([w[side + "W"] + w[side + "b"], np.zeros((3 * HIDDEN, 1), np.float32)], 1)
            table[:HIDDEN, PAD_CODE] = PAD
            steps_seen = [] if trace is not None else None
            h = run_direction(lambda t: table.take(codes[t], axis=1, mode="clip"), steps, w[side + "U"], n, side == "b", steps_seen)
            if trace is not None:
                trace[side] = (h, steps_seen)
            out = out + w[side + "V"] @ h
        out -= out.max(axis=1, keepdims=True)
        # exp(x) as (1 + x / 16) ** 16, which is several times cheaper and as good here.
        out *= np.float32(1 / 16)
        out += 1
        np.maximum(out, 0, out=out)
        for _ in range(4):
            np.multiply(out, out, out=out)
        out /= out.sum(axis=1, keepdims=True)
        return out

    def documents(self, texts: pa.Array) -> np.ndarray:
        """Mean position probabilities of each text, (texts, languages); zeros for empty texts."""
        found = np.zeros((len(texts), len(self.languages)))
        for part in text_slices(texts):
            size = np.diff(part.offsets)
            pieces = -(-size // PIECE)
            doc = np.repeat(np.arange(len(size)), pieces)
            k = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start = part.offsets[doc] + k * size[doc] // pieces[doc]
            end = part.offsets[doc] + (k + 1) * size[doc] // pieces[doc]
            for i in range(0, len(doc), SIDE_BY_SIDE):
                own = slice(i, i + SIDE_BY_SIDE)
                at = start[own] + np.arange(int((end[own] - start[own]).max()))[:, None]
                real = at < end[own]
                codes = np.where(real, part.data[np.minimum(at, len(part.data) - 1)], PAD_CODE)
                sums = np.einsum("tln,tn->nl", self.positions(codes), real.astype(np.float32))
                np.add.at(found, part.first + doc[own], sums)
            found[part.first : part.first + len(size)] /= np.maximum(size, 1)[:, None]
        return found


def train_language_model(texts: list[str], labels: list[str], rounds: int = 300, seed: int = 5) -> LanguageModel:
    """Fits the network on excerpts; every byte of a text has the text's language as its target."""
    languages = sorted(set(labels))
    if len(languages) < 2:
        return LanguageModel(languages, {})
    rng = np.random.default_rng(seed)
    steps = 48
    rows, targets = [], []
    for text, label in zip(texts, labels, strict=True):
        data = np.frombuffer(text.encode(), np.uint8)
        for i in range(0, max(1, len(data) - steps // 2), steps):
            piece = np.full(steps, PAD_CODE, np.int64)
            piece[: len(data[i : i + steps])] = data[i : i + steps]
            rows.append(piece)
            targets.append(languages.index(label))
    codes, targets = np.array(rows).T.copy(), np.array(targets)
    weights = {"c": np.zeros((len(languages), 1), np.float32)}
    for side in ("f", "b"):
        for k, v in init_direction(rng, 256, HIDDEN).items():
            weights[side + k] = v * np.float32(8 if k == "W" else 1)
        weights[side + "V"] = (rng.standard_normal((len(languages), HIDDEN)) * 0.3).astype(np.float32)
    model, batch = LanguageModel(languages, weights), 512
    adam = Adam(weights, 0.02)
    share = np.bincount(targets, minlength=len(languages))
    even = (len(targets) / len(languages) / np.maximum(share, 1)).astype(np.float32)
    for k in range(rounds):
        adam.rate = 0.02 * (1 - k / rounds) + 0.001
        pick = rng.integers(0, len(targets), batch)
        own, target = codes[:, pick], targets[pick]
        trace: dict = {}
        d = model.positions(own, trace)
        d[:, target, np.arange(batch)] -= 1
        d *= ((own != PAD_CODE)[:, None, :] * even[target]) / np.float32(own.size)
        grads = {"c": d.sum(axis=(0, 2))[:, None]}
        one_hot = np.zeros((own.size, 257), np.float32)
        one_hot[np.arange(own.size), own.ravel()] = 1
        for side in ("f", "b"):
            h, seen = trace[side]
            grads[side + "V"] = np.einsum("tln,thn->lh", d, h)
            dx, grads[side + "U"] = back_direction(weights[side + "V"].T @ d, weights[side + "U"], seen)
            by_code = dx.transpose(1, 0, 2).reshape(3 * HIDDEN, -1) @ one_hot[:, :256]
            grads[side + "W"], grads[side + "b"] = by_code, by_code.sum(axis=1, keepdims=True)
        adam.step(grads)
    return model


def fit_language_model(labelled: DataFrame, per_language: int = 300, seed: int = 5) -> LanguageModel:
    """Trains on ``text`` and ``lang`` of at most ``per_language`` rows of each language."""
    room = F.greatest(F.length("text") - EXCERPT, F.lit(0)) + 1
    start = (1 + F.pmod(F.xxhash64("text"), room)).cast("int")
    excerpts = labelled.select("lang", F.substr("text", start, F.lit(EXCERPT)).alias("text"))
    rows = bounded_sample(excerpts, "lang", per_language, seed)
    return train_language_model([r["text"] for r in rows], [r["lang"] for r in rows], seed=seed)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the mean probability of that language.

    Texts that are null or hold no letter get ``und`` with score 0. A model of a single
    language always predicts it, with score 1; one of none predicts ``und``.
    """

    def score(texts: pa.Array) -> list[pa.Array]:
        if not model.languages:
            return [pa.array([UNDETERMINED] * len(texts), pa.string()), pa.array([0.0] * len(texts), pa.float64())]
        means = model.documents(texts) if model.weights else np.ones((len(texts), 1))
        best = means.argmax(axis=1)
        names = np.array(model.languages, dtype=object)[best]
        return [pa.array(names, pa.string()), pa.array(np.clip(means[np.arange(len(best)), best], 0, 1), pa.float64())]

    found = with_scores(docs, "lang_pred string, score double", score)
    known = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return found.withColumn("lang_pred", F.when(known, F.col("lang_pred")).otherwise(UNDETERMINED)).withColumn(
        "score", F.when(known & (F.col("lang_pred") != UNDETERMINED), F.col("score")).otherwise(0.0)
    )
