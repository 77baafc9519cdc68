"""Identify the language of texts by averaged subword embeddings.

A text's features are its overlapping runs of two to four bytes, A-Z lower-cased,
hashed to ``BUCKETS``.  Their embeddings are averaged, and a linear softmax over the
average gives the languages; both are trained by stochastic gradient descent with
numpy, on at most ``SAMPLE_ROWS`` labelled documents.  A part of those is held back to
set the temperature that makes scores agree with how often predictions are right.

These scores only compare the languages with each other.  Whether a text is in any of them
shows in its fit: how much more likely its runs are in the predicted language than if all
buckets were alike, as a mean logarithm.  The least fit of a known language is set on the
held-back texts, against the same texts with their own language left out and with their
letters shuffled.

As the embeddings are only ever averaged and multiplied by the output layer, prediction
uses their product, one number for each bucket and language.

A text that is null, or has no letter, is ``und`` with score 0, as is every text if no
document had a label to learn from.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citypulse.llm.texts import text_slices

UNKNOWN = "und"
BUCKETS = 1 << 13
RUN_BYTES = (2, 3, 4)
SAMPLE_ROWS = 3000
DIMENSIONS = 16
EPOCHS = 12
BATCH_ROWS = 32
RATE = 20.0
#: Weight of evenly spread runs against those of the learned texts.
SMOOTHING = 0.05

_FOLDED = np.arange(256, dtype=np.uint32)
_FOLDED[65:91] += 32
_FOLDED[:65] = 32  # digits, signs and white space all separate words


def _buckets(data: np.ndarray, offsets: np.ndarray, width: int) -> np.ndarray:
    """The bucket of the run that starts at each byte, or ``BUCKETS`` where it would leave its text."""
    code = np.zeros(len(data), np.uint32)
    folded = _FOLDED[data]
    for k in range(width):
        code[: len(data) - k] = code[: len(data) - k] * np.uint32(257) + folded[k:]
    found = ((code * np.uint32(2654435761)) >> np.uint32(32 - BUCKETS.bit_length() + 1)).astype(np.int32)
    for k in range(1, width):
        last = offsets[1:] - k
        found[last[last >= offsets[:-1]]] = BUCKETS
    return found


def features(texts: list[str]) -> np.ndarray:
    """One row for each text: the share of each bucket in its runs."""
    found = np.zeros((len(texts), BUCKETS), np.float32)
    for row, data, offsets in text_slices(pa.array(texts, pa.string())):
        for width in RUN_BYTES:
            own = _buckets(data, offsets, width)
            for k, (a, b) in enumerate(zip(offsets, offsets[1:])):
                found[row + k] += np.bincount(own[a:b], minlength=BUCKETS + 1)[:BUCKETS]
    return found / np.maximum(found.sum(axis=1, keepdims=True), 1)


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class LanguageModel:
    """``weights`` has a row for each bucket and one of zeros, and a column for each language."""

    languages: tuple[str, ...]
    weights: np.ndarray
    bias: np.ndarray
    fits: np.ndarray
    reject_below: float

    def scores(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The probability of each language and the fit with it, a row for each text."""
        return _softmax(self._means(texts, self.weights) + self.bias), self._means(texts, self.fits)

    def _means(self, texts: pa.Array, weights: np.ndarray) -> np.ndarray:
        found = np.zeros((len(texts), len(self.languages)))
        for row, data, offsets in text_slices(texts):
            own = np.flatnonzero(np.diff(offsets))
            total, runs = np.zeros((len(own), len(self.languages))), np.zeros(len(own))
            if len(own):
                for width in RUN_BYTES:
                    buckets = _buckets(data, offsets, width)
                    runs += np.maximum(np.diff(offsets)[own] - width + 1, 0)
                    for k in range(len(self.languages)):
                        total[:, k] += np.add.reduceat(weights[k][buckets], offsets[:-1][own])
            found[row + own] = total / np.maximum(runs, 1)[:, None]
        return found


def train(texts: list[str], labels: list[str], seed: int = 1) -> LanguageModel:
    """Learn from texts and their languages."""
    languages = tuple(sorted(set(labels)))
    chance = np.random.default_rng(seed)
    x, y = features(texts), np.array([languages.index(v) for v in labels])
    order = chance.permutation(len(y))
    held, learned = order[: len(y) // 5], order[len(y) // 5 :]
    embeddings = chance.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    output = chance.normal(0, 0.1, (DIMENSIONS, len(languages))).astype(np.float32)
    bias = np.zeros(len(languages), np.float32)
    for epoch in range(EPOCHS):
        rate = RATE * (1 - epoch / EPOCHS)
        for at in range(0, len(learned), BATCH_ROWS):
            rows = learned[at : at + BATCH_ROWS]
            average = x[rows] @ embeddings
            error = _softmax(average @ output + bias)
            error[np.arange(len(rows)), y[rows]] -= 1
            error /= len(rows)
            step = x[rows].T @ (error @ output.T)
            output -= rate / 20 * average.T @ error
            bias -= rate / 200 * error.sum(axis=0)
            embeddings -= rate * step
    weights = embeddings @ output
    held = held if len(held) else learned
    logits = x[held] @ weights + bias

    def loss(sharpness: float) -> float:
        right = _softmax(logits * sharpness)[np.arange(len(held)), y[held]]
        return -np.log(np.maximum(right, 1e-9)).mean()

    sharpness = min(np.geomspace(0.1, 10, 41), key=loss)
    none = np.zeros(len(languages), np.float32)
    columns = np.vstack([weights, none]).T * sharpness
    fits = _fits(x[learned], y[learned], len(languages))
    lowest = _least_fit([texts[k] for k in held], x[held], y[held], fits, chance)
    return LanguageModel(
        languages,
        np.ascontiguousarray(columns, np.float32),
        bias * sharpness,
        np.ascontiguousarray(np.vstack([fits, none]).T, np.float32),
        lowest,
    )


def _fits(x: np.ndarray, y: np.ndarray, n: int) -> np.ndarray:
    """How much likelier each bucket is in each language than if all were alike."""
    usual = [x[y == k].mean(axis=0) if (y == k).any() else x.mean(axis=0) for k in range(n)]
    return np.log((np.array(usual).T * BUCKETS + SMOOTHING) / (1 + SMOOTHING))


def _least_fit(texts: list[str], x: np.ndarray, y: np.ndarray, fits: np.ndarray, chance: np.random.Generator) -> float:
    """The fit that best divides texts in a known language from others."""
    every, rows = x @ fits, np.arange(len(y))
    own = every[rows, y]
    every[rows, y] = -np.inf
    shuffled = features(["".join(chance.permutation(list(t))) if t else t for t in (t[:2000] for t in texts)]) @ fits
    others = np.append(shuffled.max(axis=1), every.max(axis=1) if fits.shape[1] > 1 else [])
    own, others = np.sort(own), np.sort(others)
    places = np.unique(np.append(own, others))
    places = np.append(places[0] - 1, (places[1:] + places[:-1]) / 2)
    lost = np.searchsorted(own, places) / len(own)
    kept = 1 - np.searchsorted(others, places) / len(others)
    return float(places[np.argmin(lost + kept)])


def train_on(documents: DataFrame) -> LanguageModel | None:
    """Learn from ``text`` and ``lang`` of a sample with up to as many texts of each language,
    drawn by a hash of the text wherever they stand; None if no document has both."""
    labelled = documents.where("text IS NOT NULL AND lang IS NOT NULL").select(
        "text", "lang", F.xxhash64("text").alias("hash")
    )
    n_languages = labelled.select("lang").distinct().count()
    if not n_languages:
        return None
    # Of each language's texts, one for each remainder of the hash.
    part = F.pmod("hash", F.lit(max(1, SAMPLE_ROWS // n_languages)))
    drawn = labelled.groupBy("lang", part.alias("part")).agg(F.min("hash").alias("hash")).select("lang", "hash")
    rows = labelled.join(F.broadcast(drawn), ["lang", "hash"]).dropDuplicates(["lang", "hash"]).collect()
    rows.sort(key=lambda r: (r.lang, r.text))
    return train([r.text for r in rows], [r.lang for r in rows])


def predicted_language(model: LanguageModel | None, text: Column | str) -> Column:
    """A struct of ``lang``, ``score`` and ``fit`` for the text in a column."""
    text = F.col(text) if isinstance(text, str) else text
    unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"), F.lit(0.0).alias("fit"))
    if model is None:
        return unknown

    @F.arrow_udf("struct<lang: string, score: double, fit: double>")
    def predict(texts: pa.Array) -> pa.Array:
        scores, fits = model.scores(texts)
        best, rows = scores.argmax(axis=1), np.arange(len(scores))
        names = pa.array(np.array(model.languages, object)[best], pa.string())
        return pa.StructArray.from_arrays(
            [names, pa.array(scores[rows, best]), pa.array(fits[rows, best])], ["lang", "score", "fit"]
        )

    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), predict(text)).otherwise(unknown)
