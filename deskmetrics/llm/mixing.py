"""Mixing documents so that each domain holds its target share of the tokens.

A document belongs to every domain to some degree: a classifier trained on
labelled rows gives its shares. Each document gets a rate, the number of times
it is read on average, such that the expected tokens per domain meet the
targets. The rates are the nearest ones, in least squares, to reading everything
once: gradient steps scaled by the curvature, each projected onto the allowed
rates. A step needs only a few sums from the data.
"""

from __future__ import annotations

import warnings
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from deskmetrics.llm.tables import stored, texts
from deskmetrics.llm.text_features import Classifier, fit, trigram_shares
from deskmetrics.llm.words import slices

LABELLED_ROWS = 6_000
MOST_READS = 100.0
CLOSE_ENOUGH = 0.001
# Steps end far earlier, when the targets are met or nothing improves.
MOST_STEPS = 200
# Keeps the search finite when targets are out of reach.
DAMPING = 1e-9


def train_domains(labelled: DataFrame, domains: list[str], rows: int = LABELLED_ROWS) -> Classifier:
    """A classifier from ``text`` to the domain named in ``domain``.

    It is fitted on about ``rows`` labelled rows, chosen by a hash of the whole
    row, so one much-copied text does not crowd out the others; rows with a NULL
    or unlisted domain are left out.
    """
    number = F.array_position(F.array(*map(F.lit, domains)), F.col("domain")) - 1
    known = labelled.filter(F.col("domain").isin(domains)).select(
        F.coalesce("text", F.lit("")).alias("text"),
        number.alias("label"),
        F.pmod(F.xxhash64(*map(F.col, labelled.columns)), F.lit(1 << 30)).alias("draw"),
    )
    chosen = known.filter(F.col("draw") < min(1.0, rows / max(1, known.count())) * (1 << 30))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = [v.tolist() for v in trigram_shares(batch.column("text"))]
            columns = [batch.column("label"), pa.array(vectors, pa.list_(pa.float32()))]
            yield pa.RecordBatch.from_arrays(columns, ["label", "features"])

    return fit(stored(chosen.mapInArrow(features, "label long, features array<float>"), "labelled"), len(domains))


def _shares(model: Classifier, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Words of each text, and its share in each domain, in whole percent.

    Rounding lets the search for rates work on groups of like documents.
    """
    counts = [part.count_words() for part in slices(column, lower=False)]
    # A text's vector is far larger than its shares: hold those of a few texts at a time.
    shares = [model.probabilities(np.stack(some)) for some in batched(trigram_shares(column), 256)]
    shares = np.concatenate([np.zeros((0, len(model.biases))), *shares])
    return np.concatenate([np.zeros(0, np.int64), *counts]), shares.round(2)


@dataclass
class Mix:
    """Turns domain shares into rates between ``least`` and ``most``.

    ``reached`` has the share of each domain in the mix. ``wanted`` is false for
    domains whose target is out of reach; the others keep their proportions.
    """

    least: float
    most: float
    weights: np.ndarray
    wanted: np.ndarray
    slopes: np.ndarray
    reached: np.ndarray

    def excess(self, shares: np.ndarray) -> np.ndarray:
        """Per document how far each domain's share lies above its target, and 1,
        which stands for its size."""
        wanted = np.where(self.wanted, shares, 0.0)
        target = np.where(self.wanted, self.weights, 0.0) / self.weights[self.wanted].sum()
        return np.column_stack([wanted - wanted.sum(1, keepdims=True) * target, np.ones(len(shares))])

    def rates(self, shares: np.ndarray) -> np.ndarray:
        return np.clip(1 + self.excess(shares) @ self.slopes, self.least, self.most)


def domain_shares(docs: DataFrame, model: Classifier) -> DataFrame:
    """``doc_id``, ``n_tokens`` (words) and ``shares`` of every document."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_tokens, shares = _shares(model, batch.column("text"))
            columns = [batch.column("doc_id"), pa.array(n_tokens, pa.int64()), pa.array(shares.tolist(), pa.list_(pa.float64()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "shares"])

    return texts(docs).mapInArrow(score, "doc_id long, n_tokens long, shares array<double>")


def _summed(groups: DataFrame, of: Callable[[np.ndarray, np.ndarray], np.ndarray], length: int) -> np.ndarray:
    """The sum over all groups of documents of ``of(shares, tokens)``."""

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(length)
        for batch in batches:
            if len(batch):
                total += of(np.stack(batch["shares"]), batch["n_tokens"].to_numpy(float)).ravel()
        yield pd.DataFrame({"place": range(length), "value": total})

    sums = groups.select("shares", "n_tokens").mapInPandas(add, "place int, value double").groupBy("place")
    total = np.zeros(length)
    for row in sums.agg(F.sum("value").alias("value")).collect():
        total[row["place"]] = row["value"]
    return total


def _fit_slopes(groups: DataFrame, mix: Mix, size: float) -> None:
    """Set the slopes and reached shares that meet the wanted targets as nearly as
    the allowed rates permit.

    The rates follow from one slope per domain, so the search has as many unknowns
    as there are domains. Each pass over the groups tries several lengths of one
    step and returns all that the next step needs.
    """
    unknowns = len(mix.weights) + 1
    # With a least rate above 0 the mix may have to grow: its size is then free.
    free_size = mix.least > 0
    aim = np.append(np.zeros(unknowns - 1), 0.0 if free_size else 1.0)
    lengths = 4.0 ** -np.arange(16)
    step, best = np.zeros(unknowns), np.inf

    for _ in range(MOST_STEPS):
        tried = mix.slopes + lengths[:, None] * step

        def measure(shares: np.ndarray, tokens: np.ndarray) -> np.ndarray:
            excess, n = mix.excess(shares), tokens / size
            if free_size:
                excess[:, -1] = 0
            rows = []
            for slopes in tried:
                free = 1 + excess @ slopes
                rate = np.clip(free, mix.least, mix.most)
                inside = n * (free == rate)
                cost = n @ (rate * free - rate**2 / 2)
                curvature = (excess * inside[:, None]).T @ excess
                most = n @ np.where(free > 1, mix.most * (free - 1), mix.least * (free - 1))
                rows.append(np.concatenate([[cost, most], (n * rate) @ excess, curvature.ravel(), (n * rate) @ shares]))
            return np.stack(rows)

        found = _summed(groups, measure, len(lengths) * (1 + 2 * unknowns + unknowns**2)).reshape(len(lengths), -1)
        costs = found[:, 0] - tried @ aim + DAMPING / 2 * (tried**2).sum(1)
        chosen = int(np.argmin(costs))
        if costs[chosen] >= best - 1e-15 * abs(best):
            return
        best, mix.slopes = costs[chosen], tried[chosen]
        (_, most), pull, curvature, total = np.split(found[chosen], np.cumsum([2, unknowns, unknowns**2]))
        mix.reached = total / max(total.sum(), 1e-300)
        pull = pull - aim
        # If no allowed rates come up to the aim along the slopes, none can meet it.
        if np.abs(pull).max() <= CLOSE_ENOUGH / 10 * total.sum() or most < mix.slopes @ aim - 1e-9:
            return
        curvature = curvature.reshape(unknowns, unknowns) + DAMPING * np.eye(unknowns)
        step = -np.linalg.solve(curvature, pull + DAMPING * mix.slopes)


def find_mix(scored: DataFrame, weights: list[float], least: float = 0.0, most: float = MOST_READS) -> Mix:
    """Rates between ``least`` and ``most`` whose domain totals meet the weights.

    The whole mix is as large as the input, or, where ``least`` is above 0, as
    large as it must be. If the targets cannot all be met with these rates, the
    domain furthest below its target is given up, and the others keep their
    proportions: see ``Mix``. Documents with equal shares are added up first; every
    step then reads those sums only.
    """
    groups = stored(
        scored.where(F.col("n_tokens") > 0).groupBy("shares").agg(F.sum("n_tokens").alias("n_tokens")), "share-groups"
    )
    count = len(weights)
    weights = np.array(weights, float) / np.sum(weights)
    start = _summed(groups, lambda shares, tokens: tokens @ shares, count)
    wanted = weights > 0
    while True:
        mix = Mix(least, most, weights, wanted.copy(), np.zeros(count + 1), start / max(1.0, start.sum()))
        if not start.sum():
            return mix
        _fit_slopes(groups, mix, start.sum())
        held = mix.reached[wanted].sum()
        if held and np.abs(mix.reached / held - weights / weights[wanted].sum())[wanted].max() <= CLOSE_ENOUGH:
            return mix
        if wanted.sum() == 1:
            return mix
        wanted[np.argmin(np.where(wanted, mix.reached / np.maximum(weights, 1e-300), np.inf))] = False


def _warn_of_missed_targets(mix: Mix, targets: Mapping[str, float]) -> None:
    for domain, weight, wanted, reached in zip(targets, mix.weights, mix.wanted, mix.reached):
        if weight > 0 and not wanted:
            warnings.warn(f"{domain!r} is out of reach: {reached:.2%} of the tokens instead of {weight:.2%}", stacklevel=3)


def copies(rate: Column, key: Column) -> Column:
    """A whole number of copies whose mean is ``rate``, always the same for a key."""
    chance = F.pmod(F.xxhash64(key), F.lit(1 << 30)) / float(1 << 30)
    return (F.floor(rate) + (chance < rate - F.floor(rate)).cast("long")).cast("long")


def mixing_rates(docs: DataFrame, labelled: DataFrame, targets: Mapping[str, float]) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``shares`` (in the order of ``targets``), ``rate`` and ``copies``.

    ``labelled`` has ``text`` and ``domain``. Texts that are NULL or empty have
    no tokens; they keep the rate their default shares give. Repeated rows are
    rated each. A warning names every domain whose target is out of reach.
    """
    scored = stored(domain_shares(docs, train_domains(labelled, list(targets))), "shares")
    mix = find_mix(scored, list(targets.values()))
    _warn_of_missed_targets(mix, targets)

    @F.pandas_udf(DoubleType())
    def rate(shares: pd.Series) -> pd.Series:
        return pd.Series(mix.rates(np.stack(shares))) if len(shares) else pd.Series([], dtype=float)

    return scored.withColumn("rate", rate("shares")).withColumn("copies", copies(F.col("rate"), F.col("doc_id")))


def mix_documents(docs: DataFrame, labelled: DataFrame, targets: Mapping[str, float]) -> DataFrame:
    """``docs`` with rows repeated so that the domains meet their targets.

    Every row stays at least once: short domains are repeated, none is thinned.
    A warning names every domain whose target is out of reach.
    """
    model = train_domains(labelled, list(targets))
    mix = find_mix(stored(domain_shares(docs, model), "shares"), list(targets.values()), least=1.0)
    _warn_of_missed_targets(mix, targets)

    @F.pandas_udf(DoubleType())
    def rate(text: pd.Series) -> pd.Series:
        return pd.Series(mix.rates(_shares(model, pa.array(text, pa.string()))[1]))

    rated = docs.withColumn("__rate", rate(F.coalesce("text", F.lit(""))))
    times = F.sequence(F.lit(1), copies(F.col("__rate"), F.col("text")).cast("int"))
    return rated.withColumn("__copy", F.explode(times)).select(*docs.columns)
