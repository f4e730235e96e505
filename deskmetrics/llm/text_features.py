"""Texts as fixed-length vectors, and linear classifiers over them."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmetrics.llm.words import slices

TEXT_FEATURES = 1024


def trigram_shares(column: pa.Array) -> Iterator[np.ndarray]:
    """One row per text: square roots of the shares of its hashed letter triples.

    Letters A to Z count as a to z. A text under three bytes is all zeros.
    """
    for part in slices(column, lower=True):
        b = part.data.astype(np.uint32)
        hashed = (b[:-2] * 0x9E3779B1 + b[1:-1] * 0x85EBCA77 + b[2:] * 0xC2B2AE3D) >> 22 if len(b) > 2 else b[:0]
        for start, end in zip(part.offsets[:-1].tolist(), part.offsets[1:].tolist()):
            counts = np.bincount(hashed[start : max(start, end - 2)], minlength=TEXT_FEATURES)
            yield np.sqrt(counts / max(1, end - start - 2)).astype(np.float32)


@dataclass
class Classifier:
    """Class probabilities from a linear model: one row of weights per class."""

    weights: np.ndarray
    biases: np.ndarray

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        scores = features @ self.weights.T + self.biases
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)


def fit(rows: DataFrame, classes: int, size: int = TEXT_FEATURES, strength: float = 1e-4) -> Classifier:
    """Fit on rows of ``features`` (an array of ``size``) and ``label`` (0 to ``classes`` - 1).

    A class without rows gets almost no probability; without any rows all
    classes are equally likely.
    """
    rows = rows.select(array_to_vector("features").alias("features"), F.col("label").cast("double").alias("label"))
    seen = sorted(r["label"] for r in rows.select("label").distinct().collect())
    weights, biases = np.zeros((classes, size)), np.full(classes, -20.0 if seen else 0.0)
    if len(seen) == 1:
        biases[int(seen[0])] = 0.0
    elif seen:
        model = LogisticRegression(family="multinomial", maxIter=40, regParam=strength, standardization=False).fit(rows)
        for k in map(int, seen):
            weights[k] = model.coefficientMatrix.toArray()[k]
            biases[k] = model.interceptVector[k]
    return Classifier(weights, biases)
