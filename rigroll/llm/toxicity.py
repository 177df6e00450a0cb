"""Grade the severity of toxic text with a cumulative-link ordinal regression.

A text's features are the beginnings of its words (4 and 7 letters), present or not;
beginnings catch inflected forms.  One weight vector serves all grades: the chance that
severity exceeds grade k is ``sigmoid(weights . features - threshold[k])`` with rising
thresholds, and the expected severity is the sum of these chances.

Labels say only whether a text is toxic.  Training grades toxic texts 1 to 3 by how many
different features that mark toxic text they hold; texts that are not toxic have grade 0.

Features are ranked by their correlation with the labels, which does not depend on how
many rows are labelled, so small samples and rare languages keep their marks.  A feature
with little evidence is not dropped but held near 0 by a stronger penalty.

The model is fitted on a bounded sample of labelled rows, taken by a hash of the id:
``MOST_ROWS`` rows and ``MOST_FEATURES`` features whatever the tables' size.  Scoring
reads every text whole, in one pass without a shuffle.

Odd input: null and empty texts have no features and are not toxic.  Without labelled
rows of both kinds nothing can be learnt, and every severity is 0.  Repeated labels count
repeatedly.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rigroll.session import stored

MOST_ROWS = 12_000
MOST_FEATURES = 4_000
GRADES = 3
REJECT_FROM = 0.5
_WORDS = re.compile(r"\w+")


def features(text: str | None) -> set[str]:
    words = set(_WORDS.findall(text.lower())) if text else set()
    return {w[:4] for w in words} | {w[:7] for w in words}


@dataclass
class OrdinalModel:
    weights: dict[str, float]
    thresholds: list[float]

    def severity(self, text: str | None) -> float:
        if not self.weights:
            return 0.0
        score = sum(map(self.weights.__getitem__, features(text) & self.weights.keys()))
        return float(np.sum(1 / (1 + np.exp(np.clip(np.array(self.thresholds) - score, -50, 50)))))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def fit_ordinal(
    rows: np.ndarray, columns: np.ndarray, grades: np.ndarray, n_features: int,
    steps: int = 400, rate: float = 0.1, penalty: float | np.ndarray = 1e-6,
) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds by gradient descent (Adam) on the ordinal likelihood.

    ``rows`` and ``columns`` are the places of the features that are present;
    ``penalty`` is one for all features or one for each.
    """
    n, top = len(grades), int(grades.max())
    gaps = np.zeros(top)  # the first threshold, then logarithms of the steps between them
    gaps[0] = np.log((grades == 0).sum() / max(1, (grades > 0).sum()))
    weights = np.zeros(n_features)
    state = [np.zeros(n_features + top), np.zeros(n_features + top)]
    for step in range(1, steps + 1):
        rises = np.exp(gaps[1:])
        thresholds = np.concatenate(([-np.inf], gaps[0] + np.concatenate(([0], np.cumsum(rises))), [np.inf]))
        score = np.bincount(rows, weights[columns], n)
        above, below = _sigmoid(thresholds[grades + 1] - score), _sigmoid(thresholds[grades] - score)
        below[grades == 0], above[grades == top] = 0, 1
        chance = np.maximum(above - below, 1e-12)
        d_above, d_below = above * (1 - above) / chance / n, below * (1 - below) / chance / n
        by_weight = np.bincount(columns, (d_above - d_below)[rows], n_features) + penalty * weights
        by_threshold = np.bincount(grades, -d_above, top + 1)[:top] + np.bincount(grades, d_below, top + 1)[1:]
        later = np.cumsum(by_threshold[::-1])[::-1]
        slope = np.concatenate((by_weight, later[:1], later[1:] * rises))
        state = [0.9 * state[0] + 0.1 * slope, 0.999 * state[1] + 0.001 * slope**2]
        move = rate * (state[0] / (1 - 0.9**step)) / (np.sqrt(state[1] / (1 - 0.999**step)) + 1e-9)
        weights, gaps = weights - move[:n_features], gaps - move[n_features:]
    return weights, gaps[0] + np.concatenate(([0], np.cumsum(np.exp(gaps[1:]))))


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        seen, toxic = Counter(), Counter()
        for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            found = features(text)
            seen.update(found)
            if label:
                toxic.update(found)
        names = list(seen)
        yield pa.record_batch(
            [pa.array(names, pa.string()), pa.array([seen[f] for f in names], pa.int64()),
             pa.array([toxic[f] for f in names], pa.int64())], names=["feature", "seen", "toxic"],
        )


def _present(chosen: dict[str, int]):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = [[chosen[f] for f in features(t) & chosen.keys()] for t in batch.column(0).to_pylist()]
            yield pa.record_batch([batch.column(1), pa.array(places, pa.list_(pa.int32()))], names=["toxic", "places"])

    return run


def train(docs: DataFrame, labels: DataFrame, most_rows: int = MOST_ROWS, most_features: int = MOST_FEATURES) -> OrdinalModel:
    """Fit on ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic)."""
    known = labels.where("doc_id is not null and toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    n = known.count()
    share = int(min(1.0, most_rows / max(1, n)) * (1 << 20))
    chosen_rows = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share).orderBy(F.xxhash64("doc_id")).limit(2 * most_rows)
    # At most 2 * most_rows small rows, so the texts stay where they are.
    sample = stored(docs.select("doc_id", "text").join(F.broadcast(chosen_rows), "doc_id").select("text", "toxic"), "toxicity-sample")
    n_all, n_toxic = sample.agg(F.count(F.lit(1)), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not 0 < n_toxic < n_all:
        return OrdinalModel({}, [0.0] * GRADES)
    rate = n_toxic / n_all
    # How far a feature's toxic count lies from what chance would give, in standard deviations:
    # the correlation with the labels times the root of n_all, so both give the same order.
    far = (F.col("toxic") - F.col("seen") * rate) / F.sqrt(F.col("seen") * (rate * (1 - rate)))
    picked = (
        sample.mapInArrow(_count, "feature string, seen long, toxic long")
        .groupBy("feature").agg(F.sum("seen").alias("seen"), F.sum("toxic").alias("toxic"))
        .withColumn("far", far).orderBy(F.abs("far").desc(), "feature").limit(most_features).collect()
    )
    names = [r.feature for r in picked]
    table = sample.mapInArrow(_present({f: i for i, f in enumerate(names)}), "toxic int, places array<int>").toArrow()
    toxic = table.column("toxic").to_numpy().astype(bool)
    lists = table.column("places").to_pylist()
    rows = np.repeat(np.arange(len(lists)), [len(x) for x in lists])
    columns = np.fromiter((i for x in lists for i in x), np.int64, len(rows))
    # Marks are mostly seen in toxic texts, also if two average texts more had held them.
    marks = np.array([r.far > 0 and r.toxic + 2 * rate > (r.seen + 2) / 2 for r in picked], float)
    held = np.bincount(rows, marks[columns], len(lists)) if len(rows) else np.zeros(len(lists))
    cuts = np.quantile(held[toxic], np.arange(1, GRADES) / GRADES)
    grades = np.where(toxic, 1 + (held[:, None] > cuts).sum(axis=1), 0)
    evidence = np.maximum(0.3, np.abs([r.far for r in picked]))
    weights, thresholds = fit_ordinal(rows, columns, grades, len(names), penalty=(4 / evidence) ** 4 / n_all)
    return OrdinalModel(dict(zip(names, weights.tolist())), thresholds.tolist())


def _score(model: OrdinalModel):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            severity = [model.severity(t) for t in batch.column("text").to_pylist()]
            yield pa.record_batch([batch.column("row"), pa.array(severity, pa.float64())], names=["row", "severity"])

    return run


def with_severity(rows: DataFrame, model: OrdinalModel) -> DataFrame:
    """(row, severity) for ``rows`` of (text, row); severity is between 0 and 3."""
    kind = rows.schema["row"].dataType.simpleString()
    return rows.select("text", "row").mapInArrow(_score(model), f"row {kind}, severity double")


def not_toxic(docs: DataFrame, model: OrdinalModel, reject_from: float = REJECT_FROM) -> DataFrame:
    """``docs`` without texts whose expected severity is ``reject_from`` or more."""
    rows = docs.select("text", F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    return with_severity(rows, model).where(F.col("severity") < reject_from).select("row.*")
