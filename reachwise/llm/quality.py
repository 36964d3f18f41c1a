"""Quality classifier: regularised quadratic discriminant analysis of document statistics."""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachwise.llm.common import map_texts
from reachwise.llm.language import fold
from reachwise.session import materialize

_BYTES = np.arange(256)
_CLASSES = np.stack(
    [
        (_BYTES >= 65) & (_BYTES <= 90),
        (_BYTES >= 97) & (_BYTES <= 122),
        (_BYTES >= 48) & (_BYTES <= 57),
        np.isin(_BYTES, list(b".,;:?'\"()-")),
        np.isin(_BYTES, list(b"!")),
        np.isin(_BYTES, list(b"#$%&*+/<=>@[\\]^_`{|}~")),
        _BYTES == 10,
        _BYTES >= 128,
    ]
).astype(np.float64)
STATISTICS = 14


def statistics(text: str | None) -> list[float]:
    """Log-scaled statistics of a whole text; an empty or null text has those of no words."""
    raw = (text or "").encode("utf-8", "replace")
    counts = _CLASSES @ np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    words, lines = raw.split(), raw.split(b"\n")
    ratio = lambda part, whole: math.log((part + 0.5) / (whole + 1.0))
    return [
        *(ratio(c, len(raw)) for c in counts.tolist()),
        math.log1p(len(words)),
        ratio(len(raw), len(words)),
        ratio(len(set(words)), len(words)),
        ratio(len(lines) - len(set(lines)), len(lines)),
        ratio(len(zlib.compress(raw, 1)), len(raw)),
        ratio(sum(map(len, set(lines))), len(raw)),
    ]


@dataclass(frozen=True)
class Discriminant:
    """Per class: log prior, mean, inverse Cholesky factor and half log determinant."""

    priors: tuple[float, ...]
    means: np.ndarray
    factors: np.ndarray
    halves: np.ndarray

    def probability(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row, from the difference of the log densities."""
        if not len(self.means):
            return np.full(len(x), math.exp(self.priors[1]) if self.priors else 0.5)
        log = [
            p - h - 0.5 * np.square((x - m) @ f.T).sum(1)
            for p, m, f, h in zip(self.priors, self.means, self.factors, self.halves, strict=True)
        ]
        return 1 / (1 + np.exp(np.clip(log[0] - log[1], -700, 700)))


def fit(examples: DataFrame, shrinkage: float = 0.1) -> Discriminant:
    """Fit from all rows of ``examples`` (label 0 or 1, statistics).

    Spark sums each class's counts, statistics and products; only these sums reach the driver.
    A class covariance is shrunk towards the pooled one and its diagonal. With one class only,
    or none, every text gets that class's share, or 0.5.
    """
    size = STATISTICS + 1
    x = F.concat(F.array(F.lit(1.0)), F.col("statistics"))
    products = F.flatten(F.transform(x, lambda a: F.transform(x, lambda b: a * b)))
    summed = examples.where("label in (0, 1)").select("label", F.posexplode(products)).groupBy("label", "pos").agg(F.sum("col"))
    moments = np.zeros((2, size * size))
    for label, at, total in summed.collect():
        moments[label, at] = total
    moments = moments.reshape(2, size, size)
    n = moments[:, 0, 0]
    if not n.all():
        return Discriminant((-1e9 if n[0] else 0.0, -1e9 if not n[1] else 0.0) if n.any() else (), np.zeros((0, 0)), np.zeros(0), np.zeros(0))
    means = moments[:, 0, 1:] / n[:, None]
    scatter = moments[:, 1:, 1:] - n[:, None, None] * means[:, :, None] * means[:, None, :]
    pooled = scatter.sum(0) / n.sum()
    factors, halves = [], []
    for k in range(2):
        s = (1 - shrinkage) * (scatter[k] + 10 * pooled) / (n[k] + 10) + shrinkage * np.diag(np.diag(pooled))
        lower = np.linalg.cholesky(s + 1e-6 * np.eye(STATISTICS))
        factors.append(np.linalg.inv(lower))
        halves.append(np.log(np.diag(lower)).sum())
    return Discriminant(tuple(np.log(n / n.sum())), means, np.stack(factors), np.array(halves))


def score(described: DataFrame, model: Discriminant) -> DataFrame:
    """doc_id and score of rows with ``statistics``."""
    schema = described.select("doc_id", F.lit(0.0).alias("score")).schema

    def convert(frames: Iterator) -> Iterator:
        for frame in frames:
            if len(frame):
                frame["score"] = model.probability(np.stack(frame["statistics"].to_numpy()))
                yield frame[["doc_id", "score"]]

    return described.select("doc_id", "statistics").mapInPandas(convert, schema)


def describe(docs: DataFrame) -> DataFrame:
    """doc_id and statistics of every whole text."""
    return map_texts(docs, "statistics array<double>", lambda texts: ((statistics(t),) for t in texts))


def score_documents(spark: SparkSession, root: str, threshold: float = 0.3) -> DataFrame:
    """Quality of every document, learned from the labelled ones of four of five folds."""
    described = materialize(describe(spark.read.parquet(f"{root}/documents.parquet")))
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    held_out = fold(F.col("doc_id"), 5) == 0
    model = fit(described.where(~held_out).join(labels, "doc_id"))
    return score(described, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )
