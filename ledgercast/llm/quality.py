"""Text quality by a support vector machine on naive Bayes features.

A text is described by which n-grams of one to three word shapes it holds. A
shape keeps what tells prose from debris and drops the letters themselves:
runs of lower-case letters, capitals and digits become ``a``, ``A`` and ``9``,
punctuation stays, and a word that repeats the one before it becomes ``=``.
Each n-gram's indicator is scaled by the log ratio of its counts in good and
bad texts; a linear hinge-loss model is fitted to the scaled indicators by
dual coordinate descent, and its margin is turned into a probability.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgercast.llm.common import WordCache, training_sample

LOWER, UPPER, DIGITS = re.compile(r"[^\W\d_A-ZÀ-ÖØ-Þ]+"), re.compile(r"[A-ZÀ-ÖØ-Þ]{2,}"), re.compile(r"\d+")
CAPITAL, REPEATED = re.compile(r"[A-ZÀ-ÖØ-Þ]"), re.compile(r"([^\w\s])\1+")
SAME = xxhash.xxh64_intdigest("=")
STEPS = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))  # odd multipliers that mix a shape's place in
MASK = (1 << 64) - 1


def word_shape(word: str) -> str:
    """``Version`` gives ``Ba``, ``RE:`` gives ``A:``, ``1.5%%%`` gives ``9.9%%``."""
    shape = DIGITS.sub("9", UPPER.sub("\0", LOWER.sub("a", word)))
    return REPEATED.sub(r"\1\1", CAPITAL.sub("B", shape).replace("\0", "A"))[:16]


def shape_grams(text: str | None, shapes: WordCache) -> np.ndarray:
    """The distinct 64-bit codes of a text's n-grams. A null or empty text has one of its own."""
    words = (text or "").split()
    if not words:
        return np.zeros(1, np.uint64)
    numbers = np.fromiter(map(shapes.__getitem__, words), np.uint64, len(words))
    numbers[1:][np.fromiter(map(str.__eq__, words[1:], words), bool, len(words) - 1)] = SAME
    grams = [numbers]
    for step in STEPS:
        if len(grams[-1]) > 1:
            grams.append(grams[-1][:-1] * step + numbers[len(grams):])
    return np.unique(np.concatenate(grams))


def shape_cache() -> WordCache:
    return WordCache(lambda word: xxhash.xxh64_intdigest(word_shape(word)))


@dataclass(frozen=True)
class QualityModel:
    """Weight of each n-gram code (ascending), the bias, and the line from margin to log-odds."""

    codes: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float
    offset: float

    def score(self, grams: np.ndarray) -> float:
        at = np.searchsorted(self.codes, grams)
        known = at < len(self.codes)
        at, grams = at[known], grams[known]
        hits = at[self.codes[at] == grams]
        margin = self.weights[hits].sum() / np.sqrt(max(len(hits), 1)) + self.bias
        return float(1 / (1 + np.exp(-np.clip(self.slope * margin + self.offset, -40, 40))))


def dual_coordinate_descent(rows: list[tuple[np.ndarray, np.ndarray]], signs: np.ndarray, costs: np.ndarray,
                            size: int, passes: int = 20) -> np.ndarray:
    """Weights (the last one the bias) that minimise |w|^2 / 2 + sum(cost * hinge loss)."""
    w, alpha = np.zeros(size + 1), np.zeros(len(rows))
    norms = np.array([(v @ v) + 1 for _, v in rows])
    order = np.random.default_rng(7)
    for _ in range(passes):
        moved = 0.0
        for i in order.permutation(len(rows)):
            at, values = rows[i]
            slope = signs[i] * (w[at] @ values + w[-1]) - 1
            new = min(max(alpha[i] - slope / norms[i], 0.0), costs[i])
            if change := (new - alpha[i]) * signs[i]:
                w[at] += change * values
                w[-1] += change
                alpha[i] = new
                moved = max(moved, abs(change))
        if moved < 1e-3:
            break
    return w


def fit_quality(texts: list[str], labels: np.ndarray, sample_weights: np.ndarray,
                least_documents: int = 3, cost: float = 1.0) -> QualityModel:
    """Fit to texts labelled 1 (good) or 0 (bad). Without examples of both, every text gets the known class."""
    if len(texts) == 0 or labels.min() == labels.max():
        constant = 12.0 if not len(texts) or labels[0] == 1 else -12.0
        return QualityModel(np.zeros(0, np.uint64), np.zeros(0), 0.0, 0.0, constant)
    shapes = shape_cache()
    grams = [shape_grams(text, shapes) for text in texts]
    codes, counts = np.unique(np.concatenate(grams), return_counts=True)
    codes = codes[counts >= least_documents]
    rows = []
    for found in grams:
        at = np.searchsorted(codes, found)
        rows.append(at[(at < len(codes)) & (codes[np.minimum(at, len(codes) - 1)] == found)] if len(codes) else at[:0])
    good = np.bincount(np.concatenate([r for r, y in zip(rows, labels) if y == 1]), minlength=len(codes)) + 1.0
    bad = np.bincount(np.concatenate([r for r, y in zip(rows, labels) if y == 0]), minlength=len(codes)) + 1.0
    ratio = np.log(good / good.sum()) - np.log(bad / bad.sum())
    scaled = [(r, ratio[r] / np.sqrt(max(len(r), 1))) for r in rows]
    signs = np.where(labels == 1, 1.0, -1.0)
    costs = cost * sample_weights / sample_weights.mean()

    def margins(w: np.ndarray, of: np.ndarray) -> np.ndarray:
        return np.array([w[scaled[i][0]] @ scaled[i][1] + w[-1] for i in of])

    held = np.arange(len(rows)) % 5 == 0  # margins of texts that the model has not seen give honest odds
    part = dual_coordinate_descent([r for r, h in zip(scaled, held) if not h], signs[~held], costs[~held], len(codes))
    slope, offset = fit_odds(margins(part, np.flatnonzero(held)), labels[held], sample_weights[held])
    w = dual_coordinate_descent(scaled, signs, costs, len(codes))
    return QualityModel(codes, w[:-1] * ratio, float(w[-1]), slope, offset)


def fit_odds(margins: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the log-odds of label 1 given the margin, by damped Newton steps."""
    x = np.stack([margins, np.ones(len(margins))])
    line, target = np.array([1.0, 0.0]), np.where(labels == 1, 0.999, 0.001)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(line @ x, -30, 30)))
        gradient = x @ (sample_weights * (p - target)) + 1e-3 * line
        curvature = (x * (sample_weights * p * (1 - p))) @ x.T + 1e-3 * np.eye(2)
        line = line - np.clip(np.linalg.solve(curvature, gradient), -2, 2)
    return max(float(line[0]), 0.1), float(line[1])


def train_quality(documents: DataFrame, labels: DataFrame, per_class: int = 3000) -> QualityModel:
    """Learn from at most ``per_class`` documents of each label; the bounded sample is fitted in one task."""
    sample = training_sample(documents, labels, "quality", per_class)

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat(batches, ignore_index=True)
        m = fit_quality(rows.text.tolist(), rows.label.to_numpy(), rows.weight.to_numpy())
        yield pd.DataFrame({"codes": [m.codes.tobytes()], "weights": [m.weights.tobytes()],
                            "line": [json.dumps([m.bias, m.slope, m.offset])]})

    found = sample.repartition(1).mapInPandas(fit, "codes binary, weights binary, line string").collect()
    if not found:
        return fit_quality([], np.zeros(0), np.zeros(0))
    return QualityModel(np.frombuffer(found[0]["codes"], np.uint64), np.frombuffer(found[0]["weights"]),
                        *json.loads(found[0]["line"]))


def quality_score(text: str | Column, model: QualityModel) -> Column:
    """Probability from 0 to 1 that a text is good; null counts as an empty text."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        shapes = shape_cache()
        for texts in batches:
            yield pd.Series([model.score(shape_grams(text, shapes)) for text in texts], dtype="float64")

    return score(text)
