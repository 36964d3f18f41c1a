"""Hard negatives by exact integer scores, computed with float32 matrix products.

Components are reduced modulo several small primes. Products of residues are small enough for
float32 to hold their sums exactly, and the remainders of a score modulo all primes determine
the score (Chinese remaindering). Negatives are then taken from a window below each positive.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import ceil, isqrt, prod

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reachwise.session import materialize

#: Components whose products are summed in float32 at a time.
SLICE = 1024
#: Vectors of a block, and anchors scored at a time.
BLOCK, TILE = 1 << 15, 64
NONE = np.iinfo(np.int64).min
#: Largest squared length; no score of two such vectors, times 100, leaves a long.
LARGEST = 2.0**55


def moduli(components: int, bound: int) -> list[int]:
    """The largest primes that keep sums of ``components`` products exact, enough for scores up to ``bound``."""
    chosen, candidate = [], 2 * isqrt((1 << 24) // max(components, 1)) + 1
    while prod(chosen) <= 2 * bound:
        if all(candidate % d for d in range(2, isqrt(candidate) + 1)):
            chosen.append(candidate)
        candidate -= 1
    return chosen


def balanced(values: np.ndarray, prime: int) -> np.ndarray:
    """Remainders between -prime/2 and prime/2."""
    rest = values % prime
    return rest - prime * (rest > prime // 2)


def exact_scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of all rows of two int64 matrices."""
    lengths = [np.square(m.astype(float)).sum(1).max(initial=0) for m in (a, b)]
    primes = moduli(min(a.shape[1], SLICE), int(np.sqrt(lengths[0] * lengths[1]) * (1 + 1e-9)) + 1)
    remainders = []
    for p in primes:
        total = np.zeros((len(a), len(b)), np.int64)
        for k in range(0, a.shape[1], SLICE):
            x, y = (balanced(m[:, k : k + SLICE], p).astype(np.float32) for m in (a, b))
            total += (x @ y.T).astype(np.int64)
        remainders.append(balanced(total, p))
    scores, weight = remainders[0].copy(), 1
    for i, p in enumerate(primes[1:], 1):  # digits of the score in the mixed base of the primes
        for j in range(i, len(primes)):
            inverse = pow(primes[i - 1], -1, primes[j])
            remainders[j] = balanced((remainders[j] - remainders[i - 1]) * inverse, primes[j])
        weight *= primes[i - 1]
        scores += remainders[i] * np.int64(weight)
    return scores


def highest(scores: np.ndarray, most: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(row, column, score) of the ``most`` highest scores of each row; of equal ones, the first. Clears them."""
    rows = np.arange(len(scores))
    for _ in range(min(most, scores.shape[1])):
        at = scores.argmax(1)
        best = scores[rows, at]
        some = best > NONE
        if not some.any():
            return
        yield rows[some], at[some], best[some]
        scores[rows, at] = NONE


def matrix(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width), np.int64)
    for row, vector in zip(out, vectors, strict=True):
        row[: len(vector)] = vector
    return out


def tiles(asked: pd.DataFrame, rows: pd.DataFrame) -> Iterator[tuple[pd.DataFrame, np.ndarray, np.ndarray]]:
    """A few anchors at a time, with their scores against all rows and where the labels are equal."""
    width = max(asked["q"].map(len).max(), rows["q"].map(len).max())
    vectors, labels = matrix(rows["q"], width), rows["label"].to_numpy()
    for start in range(0, len(asked), TILE):
        part = asked.iloc[start : start + TILE]
        yield part, exact_scores(matrix(part["q"], width), vectors), part["label"].to_numpy()[:, None] == labels


def in_blocks(asked: DataFrame, rows: DataFrame, sizes: tuple[int, int], compare: Callable, schema: str) -> DataFrame:
    """Every asked row meets every other row once, in the task of their two blocks.

    Both sides are dealt to blocks by a hash of their id; ``compare`` gets two blocks, ordered by id.
    """
    across = ceil(sizes[0] / BLOCK) or 1
    down = max(ceil(sizes[1] / BLOCK), rows.sparkSession.sparkContext.defaultParallelism)
    block = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = asked.withColumn("across", block(across)).withColumn("down", every(down))
    right = rows.withColumn("down", block(down)).withColumn("across", every(across))
    empty = pd.DataFrame()

    def met(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        found = list(compare(a.sort_values("vec_id"), b.sort_values("vec_id"))) if len(a) and len(b) else []
        return pd.concat(found) if found else empty

    return left.groupBy("across", "down").cogroup(right.groupBy("across", "down")).applyInPandas(met, schema)


def first(found: DataFrame, keys: list[str], score: str, tie: str, most: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc(score), tie)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def mine(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, window: tuple[int, int] = (50, 95), scale: int = 256
) -> DataFrame:
    """Hard negatives of each anchor and each of its positives.

    ``vectors`` has vec_id, label and embedding; ``is_anchor`` chooses the anchors among its rows.
    A component x counts as floor(scale * x), and a score is the integer inner product with the
    anchor; of equal scores the smaller vec_id comes first. An anchor's positives are its best
    ``positives`` other rows of the same label. Its negatives for a positive are the best
    ``negatives`` rows of other labels whose score lies within ``window`` percent of the
    positive's. Returns anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    Rows without vec_id or label take no part, nor do vectors that are null, hold a null or
    non-finite component, or are so long that a score could leave a long. A shorter vector counts
    as zero in the components it lacks. A vec_id that is repeated counts once, with the smallest
    label and vector. Anchors without positives or negatives, and empty tables, give no rows.
    """
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    length = F.aggregate("q", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    named = vectors.select("vec_id", "label", "embedding", F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"))
    usable = named.where("vec_id is not null and label is not null").where(finite).withColumn("q", scaled).where(length <= LARGEST)
    once = usable.groupBy("vec_id").agg(F.min(F.struct("label", "q")).alias("row"), F.max("is_anchor").alias("is_anchor"))
    rows = materialize(once.select("vec_id", "row.label", "row.q", "is_anchor"))
    sizes = rows.agg(F.count_if("is_anchor"), F.count("*")).first()
    anchors, rows = rows.where("is_anchor").drop("is_anchor"), rows.drop("is_anchor")

    def best_positives(asked: pd.DataFrame, others: pd.DataFrame) -> Iterator[pd.DataFrame]:
        ids = others["vec_id"].to_numpy()
        for part, scores, alike in tiles(asked, others):
            anchor = part["vec_id"].to_numpy()
            scores[~alike | (anchor[:, None] == ids)] = NONE
            for row, at, score in highest(scores, positives):
                yield pd.DataFrame({"anchor_id": anchor[row], "positive_id": ids[at], "positive_score": score})

    found = in_blocks(anchors, rows, sizes, best_positives, "anchor_id long, positive_id long, positive_score long")
    chosen = first(found, ["anchor_id"], "positive_score", "positive_id", positives)
    of_anchor = chosen.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.sort_array(F.collect_list(F.struct("positive_id", "positive_score"))).alias("p"))
    asked = materialize(anchors.join(of_anchor, "vec_id").select(
        "vec_id", "label", "q", F.col("p.positive_id").alias("ids"), F.col("p.positive_score").alias("scores")))

    def best_negatives(asked: pd.DataFrame, others: pd.DataFrame) -> Iterator[pd.DataFrame]:
        ids = others["vec_id"].to_numpy()
        for part, scores, alike in tiles(asked, others):
            scores[alike] = NONE
            anchor = part["vec_id"].to_numpy()
            for k in range(part["ids"].map(len).max()):
                has = np.flatnonzero(part["ids"].map(len).to_numpy() > k)
                positive, target = (np.array([part[c].iloc[n][k] for n in has], np.int64) for c in ("ids", "scores"))
                low, high = -(-window[0] * target // 100), window[1] * target // 100
                inside = scores[has]
                inside[(inside < low[:, None]) | (inside > high[:, None])] = NONE
                for row, at, score in highest(inside, negatives):
                    yield pd.DataFrame({"anchor_id": anchor[has][row], "positive_id": positive[row], "negative_id": ids[at],
                                        "positive_score": target[row], "negative_score": score})

    schema = "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long"
    mined = in_blocks(asked, rows, sizes, best_negatives, schema)
    return first(mined, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
