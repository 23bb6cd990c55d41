"""A quality classifier: naive Bayes features for a linear support vector machine.

A text is described by which byte trigrams it holds, hashed into a fixed number of
features. Each feature present is scaled by the log ratio of its frequency in good and
poor texts, and a linear model with hinge loss is fitted to the scaled rows by dual
coordinate descent. Fitting takes a bounded sample of labelled texts; scoring takes
every text whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acctflow.llm.words import as_bytes

FEATURES = 1 << 17
#: Labelled texts that a fit takes from each class at most, chosen by a hash of their id.
SAMPLE_PER_CLASS = 3000


class Indicators:
    """Finds the features of a text; the scratch flags are reused from text to text."""

    def __init__(self) -> None:
        self.flags = np.zeros(FEATURES, dtype=bool)

    def __call__(self, text: bytes | None) -> np.ndarray:
        data = np.frombuffer(text or b"", dtype=np.uint8).astype(np.uint32)
        if len(data) < 3:
            return np.empty(0, dtype=np.int32)
        grams = (data[:-2] << 16) | (data[1:-1] << 8) | data[2:]
        slots = (grams * np.uint32(2654435761)) >> np.uint32(32 - 17)
        self.flags[slots] = True
        found = np.flatnonzero(self.flags).astype(np.int32)
        self.flags[found] = False
        return found


@dataclass
class QualityModel:
    """Feature weights (log-count ratio times fitted coefficient), bias and the slope that maps margins to scores."""

    weights: np.ndarray
    bias: float
    slope: float

    def margin(self, features: np.ndarray) -> float:
        return float(self.weights[features].sum()) / np.sqrt(max(1, len(features))) + self.bias

    def score(self, features: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(features), -30, 30))))


def log_count_ratios(rows: list[np.ndarray], good: np.ndarray, smoothing: float = 1.0) -> np.ndarray:
    counts = np.full((2, FEATURES), smoothing)
    for features, is_good in zip(rows, good):
        counts[int(is_good), features] += 1
    counts /= counts.sum(axis=1, keepdims=True)
    return np.log(counts[1] / counts[0])


def fit_dual(rows: list[np.ndarray], good: np.ndarray, cost: float = 1.0, rounds: int = 12, seed: int = 7) -> QualityModel:
    """Minimise the L2-regularised hinge loss over the scaled indicators, one dual variable at a time.

    Both classes weigh the same in total. With no rows, or rows of one class only, every
    text scores on that class's side.
    """
    if not len(rows) or good.all() or not good.any():
        side = 1.0 if not len(rows) or good.all() else -1.0
        return QualityModel(np.zeros(FEATURES), side, 1.0)
    ratios = log_count_ratios(rows, good)
    values = [ratios[f] / np.sqrt(max(1, len(f))) for f in rows]
    norms = np.array([v @ v + 1.0 for v in values])
    signs = np.where(good, 1.0, -1.0)
    caps = cost * len(rows) / 2 / np.where(good, good.sum(), (~good).sum())
    weights, bias, duals = np.zeros(FEATURES), 0.0, np.zeros(len(rows))
    order = np.random.default_rng(seed)
    for _ in range(rounds):
        moved = 0.0
        for i in order.permutation(len(rows)):
            slack = signs[i] * (weights[rows[i]] @ values[i] + bias) - 1.0
            new = min(max(duals[i] - slack / norms[i], 0.0), caps[i])
            step = (new - duals[i]) * signs[i]
            if step:
                weights[rows[i]] += step * values[i]
                bias += step
                duals[i] = new
                moved = max(moved, abs(step))
        if moved < 1e-4:
            break
    return QualityModel(weights * ratios, bias, 2.0)


def fit_quality_model(labelled: DataFrame, sample_per_class: int = SAMPLE_PER_CLASS) -> QualityModel:
    """Fit on ``text`` and ``quality`` (1 good, 0 poor); rows with a null label are left out.

    The texts' features are found in Spark tasks; at most ``sample_per_class`` rows of each
    class come to the driver.
    """

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        indicators = Indicators()
        for batch in batches:
            yield pd.DataFrame({"good": batch["quality"] == 1, "features": [indicators(t).tobytes() for t in batch["text"]]})

    texts = labelled.where(F.col("quality").isin(0, 1)).select("quality", as_bytes("text").alias("text"))
    rows = texts.mapInPandas(describe, "good boolean, features binary").toPandas()
    rows = rows.sort_values(["good", "features"])  # one order whatever the partitions
    return fit_dual([np.frombuffer(f, dtype=np.int32) for f in rows["features"]], rows["good"].to_numpy(dtype=bool))


def labelled_sample(docs: DataFrame, labels: DataFrame, sample_per_class: int = SAMPLE_PER_CLASS) -> DataFrame:
    """Texts of up to ``sample_per_class`` labelled documents of each class, the same ones on every run.

    The ids are chosen from the labels alone, so of the documents only the chosen texts travel.
    """
    by_hash = lambda quality: (
        labels.where(F.col("quality") == quality)
        .select("doc_id", "quality")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(sample_per_class)
    )
    chosen = by_hash(0).unionByName(by_hash(1))  # two bounded parts, so broadcasting them is safe
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "quality")


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return every column of docs and ``score``, from 0 (poor) to 1 (good).

    A null or empty text holds no trigram and gets the model's bias as its margin. A column
    named ``score`` is replaced.
    """

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        indicators = Indicators()
        for batch in texts:
            yield pd.Series([model.score(indicators(t)) for t in batch], dtype="float64")

    return docs.withColumn("score", score(as_bytes("text")))
