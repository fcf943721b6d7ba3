"""Toxicity by multiple-instance learning: documents carry labels, sentences get scores.

A sentence's score is a logistic function of the weights of its words. A
document is toxic if at least one sentence is, so its score is the noisy-or of
its sentences: ``1 - prod(1 - sentence score)``. The weights are fitted to the
labels of whole documents; the sentence scores that come with them tell where
in a document the toxic passages are.

Words count with their lower-cased form and their first letters, so that
inflected and compound forms of a known word are found too.
"""

from __future__ import annotations

import json
import math
import re
from array import array
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructField, StructType

from ledgercast.llm.common import WordCache, training_sample

PREFIXES = (4, 5, 6)
PUNCTUATION = ".,;:!?\"'()[]{}*%&$#|-_"
SENTENCE_END = re.compile(r"[.!?]\s+|\n+")
SENTENCE = re.compile(r"\S.*?(?:[.!?](?=\s)|(?=\n)|$)", re.M)
SPANS = ArrayType(StructType([StructField("start", IntegerType()), StructField("end", IntegerType()),
                              StructField("score", DoubleType())]))


def word_features(word: str) -> list[str]:
    """A lower-cased word without outer punctuation, and the beginnings of longer words, marked by ``*``."""
    core = word.strip(PUNCTUATION) or word
    return [core, *(core[:n] + "*" for n in PREFIXES if len(core) >= n)]


@dataclass(frozen=True)
class ToxicityModel:
    """Weights by word feature, and the score (as a logit) of a sentence without any known feature."""

    weights: dict[str, float]
    bias: float


def fit_noisy_or(texts: list[str], labels: np.ndarray, sample_weights: np.ndarray, steps: int = 60,
                 rate: float = 0.2, penalty: float = 1e-4, least_documents: int = 4) -> ToxicityModel:
    """Fit sentence weights to document labels by gradient steps on the noisy-or likelihood.

    Only features found in ``least_documents`` texts or more get a weight, and
    an L1 ``penalty`` sets those to zero that tell little. With no texts, or
    texts of one class only, the model scores every sentence alike by that class.
    """
    if len(texts) == 0 or labels.min() == labels.max():
        return ToxicityModel({}, 12.0 if len(texts) and labels[0] == 1 else -12.0)
    features, seen = WordCache(word_features), Counter()
    for text in texts:
        seen.update({f for word in set(text.lower().split()) for f in features[word]})
    names = [f for f, n in seen.items() if n >= least_documents]
    number = {f: i for i, f in enumerate(names)}
    known = WordCache(lambda word: [number[f] for f in word_features(word) if f in number])
    ids, lengths, document_of = array("i"), [], []
    for d, text in enumerate(texts):
        for sentence in SENTENCE_END.split(text.lower()):
            before = len(ids)
            for word in sentence.split():
                ids.extend(known[word])
            lengths.append(len(ids) - before)
            document_of.append(d)
    column, document_of = np.frombuffer(ids, np.int32), np.array(document_of)
    sentence_of = np.repeat(np.arange(len(lengths)), lengths)
    parameters = np.append(np.zeros(len(names)), -6.0)  # the last is the bias
    first, second = np.zeros_like(parameters), np.zeros_like(parameters)
    balance = sample_weights / sample_weights.sum()
    for step in range(1, steps + 1):
        z = np.clip(np.bincount(sentence_of, parameters[column], len(lengths)) + parameters[-1], -30, 30)
        clean = np.maximum(np.bincount(document_of, np.logaddexp(0, z), len(texts)), 1e-12)  # -log P(no toxic sentence)
        pull = np.where(labels == 1, -1 / np.expm1(np.minimum(clean, 50)), 1.0) * balance
        slope = pull[document_of] / (1 + np.exp(-z))
        gradient = np.append(np.bincount(column, slope[sentence_of], len(names)), slope.sum())
        first, second = 0.9 * first + 0.1 * gradient, 0.99 * second + 0.01 * gradient**2
        pace = rate * math.sqrt(1 - 0.99**step) / (1 - 0.9**step) / (np.sqrt(second) + 1e-7)
        parameters -= pace * first
        shrunk = np.maximum(np.abs(parameters) - pace * penalty, 0) * np.sign(parameters)
        parameters[:-1] = shrunk[:-1]
    return ToxicityModel({f: float(w) for f, w in zip(names, parameters) if w}, float(parameters[-1]))


def train_toxicity(documents: DataFrame, labels: DataFrame, per_class: int = 2000) -> ToxicityModel:
    """Learn from at most ``per_class`` documents of each label; the bounded sample is fitted in one task."""
    sample = training_sample(documents, labels, "toxic", per_class)

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat(batches, ignore_index=True)
        model = fit_noisy_or(rows.text.tolist(), rows.label.to_numpy(), rows.weight.to_numpy())
        yield pd.DataFrame({"weights": [json.dumps(model.weights)], "bias": [model.bias]})

    found = sample.repartition(1).mapInPandas(fit, "weights string, bias double").collect()
    if not found:
        return fit_noisy_or([], np.zeros(0), np.zeros(0))
    return ToxicityModel(json.loads(found[0]["weights"]), found[0]["bias"])


def _word_weights(model: ToxicityModel) -> WordCache:
    return WordCache(lambda word: sum(model.weights.get(f, 0.0) for f in word_features(word)))


def _clean_cost(z: float) -> float:
    """-log(1 - sentence score)"""
    return z if z > 30 else math.log1p(math.exp(z))


def toxicity_score(text: str | Column, model: ToxicityModel) -> Column:
    """Score of a whole text from 0 to 1. Null and empty texts have no toxic sentence and score 0."""
    bias = model.bias

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        weight = _word_weights(model).__getitem__
        for texts in batches:
            yield pd.Series([-math.expm1(-sum(_clean_cost(bias + sum(map(weight, words)))
                                              for sentence in SENTENCE_END.split(text.lower())
                                              if (words := sentence.split()))) if text else 0.0
                             for text in texts], dtype="float64")

    return score(text)


def toxic_sentences(text: str | Column, model: ToxicityModel, threshold: float = 0.5) -> Column:
    """Start, end and score of each sentence that scores ``threshold`` or more, in text order.

    Offsets count code points. Null and empty texts have none.
    """
    bias = model.bias

    @F.pandas_udf(SPANS)
    def locate(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        weight = _word_weights(model)
        for texts in batches:
            yield pd.Series([[{"start": m.start(), "end": m.end(), "score": p}
                              for m in SENTENCE.finditer(text or "")
                              if (p := -math.expm1(-_clean_cost(
                                  bias + sum(weight[w] for w in m[0].lower().split())))) >= threshold]
                             for text in texts], dtype=object)

    return locate(text)
