"""Approximate nearest neighbours along shifted Hilbert curves, completed by an exact pass.

Several space-filling curves order the projected vectors. Rows that are near on a curve are
mostly near in space, so each query is compared with its neighbouring keys on every curve and
the finds are merged and reranked. The tenth distance so found bounds the search: each query
is then joined with the regions of the curve that can hold a nearer vector.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reachwise.session import materialize

FOUND = "query_id long, vec_id long, score double"
#: Projected dimensions of a curve and bits of each; a key fits a positive long.
AXES, BITS = 8, 7
#: Rows compared at a time, and about how many rows and queries meet in one task.
BLOCK, ROWS, QUERIES = 2048, 1 << 15, 1 << 14
#: Most regions of the first curve; the driver holds a centre and a radius of each.
REGIONS = 2048


def hilbert_keys(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Position of each row of grid cells (rows x axes) on the Hilbert curve through the grid.

    Going from the highest bit down, each axis with a set bit inverts the lower bits of the
    first axis, each other one swaps them with it; a Gray code then gives the position.
    """
    x = cells.astype(np.int64).T.copy()
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for axis in x:
            is_set = (axis >> bit & 1).astype(bool)
            swapped = np.where(is_set, 0, (x[0] ^ axis) & low)
            x[0] ^= np.where(is_set, low, swapped)
            axis ^= swapped
    for k in range(1, len(x)):
        x[k] ^= x[k - 1]
    turned = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        turned ^= np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0)
    x ^= turned
    key = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            key = key << 1 | (axis >> bit & 1)
    return key


@dataclass(frozen=True)
class Curves:
    """Projections and shifts, fitted on a sample: one Hilbert curve for each."""

    centre: np.ndarray
    projections: np.ndarray
    spreads: np.ndarray
    shifts: np.ndarray

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Curve positions, rows x curves."""
        out = []
        for p, spread, shift in zip(self.projections, self.spreads, self.shifts, strict=True):
            place = np.clip(((vectors - self.centre) @ p / spread + 3) / 7 + shift, 0, 1 - 1e-9)
            out.append(hilbert_keys((place * (1 << BITS)).astype(np.int64)))
        return np.stack(out, 1)


def fit_curves(sample: np.ndarray, curves: int, seed: int = 11) -> Curves:
    """Each curve gets the next principal axes of the sample, turned at random, and a shift."""
    rng, dims = np.random.default_rng(seed), sample.shape[1]
    centre = sample.mean(0)
    axes = np.linalg.svd(sample - centre, full_matrices=True)[2] if len(sample) > dims else np.eye(dims)
    projections = []
    for k in range(curves):
        chosen = axes[np.arange(k * AXES, (k + 1) * AXES) % dims].T
        projections.append(chosen @ np.linalg.qr(rng.normal(size=(AXES, AXES)))[0])
    projections = np.stack(projections)
    spreads = np.stack([np.maximum(((sample - centre) @ p).std(0), 1e-12) for p in projections])
    return Curves(centre, projections, spreads, rng.uniform(0, 1 / 7, (curves, AXES)))


def nearest(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray, most: int, limits: np.ndarray | None = None) -> pd.DataFrame:
    """The ``most`` nearest rows of each query, itself left out, ties to the smaller id.

    A matrix product finds the candidates; their distances are then computed exactly.
    """
    squares = np.square(queries).sum(1)[:, None] + np.square(rows).sum(1)[None] - 2 * queries @ rows.T
    squares[query_ids[:, None] == ids[None]] = np.inf
    slack = 1e-9 * (1 + np.square(rows).sum(1).max(initial=0) + np.square(queries).sum(1))
    if len(ids) > most:
        bound = np.partition(squares, most - 1, axis=1)[:, most - 1]
    else:
        bound = np.full(len(queries), np.finfo(float).max)
    if limits is not None:
        bound = np.minimum(bound, np.square(np.minimum(limits, 1e150)))
    q, r = np.nonzero(squares <= (bound + slack)[:, None])
    found = pd.DataFrame({"query_id": query_ids[q], "vec_id": ids[r], "score": np.sqrt(np.square(queries[q] - rows[r]).sum(1))})
    return top(found, most)


def top(found: pd.DataFrame, most: int) -> pd.DataFrame:
    return found.sort_values(["query_id", "score", "vec_id"]).groupby("query_id").head(most)


def blocks(frames: Iterator[pd.DataFrame], overlap: int = 0) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(ids, is a query, vectors) of consecutive rows, each block repeating the last ``overlap``."""
    last = None
    for frame in frames:
        for start in range(0, len(frame), BLOCK):
            part = frame.iloc[start : start + BLOCK]
            new = part["vec_id"].to_numpy(), part["is_query"].to_numpy(bool), np.stack(part["embedding"].to_numpy())
            last = new if last is None else tuple(np.concatenate([a[len(a) - min(overlap, len(a)) :], b]) for a, b in zip(last, new, strict=True))
            yield last


def usable(vectors: DataFrame) -> DataFrame:
    """The vectors that have a distance and the table's usual length, in double precision."""
    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = vectors.where(whole & F.exists("embedding", lambda x: x != 0) & F.col("vec_id").isNotNull())
    lengths = kept.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    kept = kept.where(F.size("embedding") == (lengths.n if lengths else 0))
    return kept.withColumn("embedding", F.col("embedding").cast("array<double>"))


def ball(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """A centre and a radius that hold all rows of a region."""
    region, centres, radii = None, [], []
    for frame in frames:
        for start in range(0, len(frame), BLOCK):
            rows = np.stack(frame["embedding"].iloc[start : start + BLOCK].to_numpy())
            region = frame["region"].iloc[0]
            centres.append(rows.mean(0))
            radii.append(np.sqrt(np.square(rows - centres[-1]).sum(1).max()))
    if centres:
        centre = np.mean(centres, 0)
        radius = (np.sqrt(np.square(np.array(centres) - centre).sum(1)) + radii).max()
        yield pd.DataFrame({"region": [region], "centre": [centre], "radius": [radius]})


def within_reach(vectors: np.ndarray, limits: np.ndarray, centre: np.ndarray, radius: float) -> np.ndarray:
    """Which queries can have a row within their limit inside the ball."""
    return np.flatnonzero(np.sqrt(np.square(vectors - centre).sum(1)) - radius <= limits * (1 + 1e-9) + 1e-9)


def complete(asked: DataFrame, queries: int, indexed: DataFrame, total: int, most: int) -> DataFrame:
    """The ``most`` nearest rows within each query's ``limit``, found in every region that its limit reaches.

    Queries and rows meet in a join on region, part of the region and group of queries, so that
    neither a large region nor a query set of any size lies whole in one task.
    """
    balls = [(r.region, np.array(r.centre), r.radius) for r in indexed.select("region", "embedding").mapInPandas(
        ball, "region int, centre array<double>, radius double").collect()]
    parts, groups = ceil(total / max(len(balls), 1) / ROWS) or 1, ceil(queries / QUERIES) or 1

    def route(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                vectors, limits = np.stack(frame["embedding"].to_numpy()), frame["limit"].to_numpy()
                for region, centre, radius in balls:
                    yield frame.iloc[within_reach(vectors, limits, centre, radius)].assign(region=region)

    def compare(asked: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"query_id": [], "vec_id": [], "score": []})]
        if len(asked) and len(rows):
            ids, vectors, limits = asked["vec_id"].to_numpy(), np.stack(asked["embedding"].to_numpy()), asked["limit"].to_numpy()
            rows = rows.sort_values(["key", "vec_id"])
            for start in range(0, len(rows), BLOCK):
                part = rows.iloc[start : start + BLOCK]
                block = np.stack(part["embedding"].to_numpy())
                centre = block.mean(0)
                near = within_reach(vectors, limits, centre, np.sqrt(np.square(block - centre).sum(1).max()))
                for q in (near[k : k + 128] for k in range(0, len(near), 128)):
                    found.append(nearest(vectors[q], ids[q], block, part["vec_id"].to_numpy(), most, limits[q]))
        return top(pd.concat(found), most)

    dealt = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    routed = asked.mapInPandas(route, "vec_id long, embedding array<double>, limit double, region int")
    left = routed.withColumn("group", dealt(groups)).withColumn("part", every(parts))
    right = indexed.select("vec_id", "embedding", "region", F.col("keys")[0].alias("key"))
    right = right.withColumn("part", dealt(parts)).withColumn("group", every(groups))
    meet = ["region", "part", "group"]
    return left.groupBy(*meet).cogroup(right.groupBy(*meet)).applyInPandas(compare, FOUND)


def search(
    vectors: DataFrame, is_query: Column, most: int = 10, curves: int = 4, window: int = 64, sample_rows: int = 5000
) -> DataFrame:
    """query_id, rank, vec_id and Euclidean score of the ``most`` nearest rows of each query.

    ``vectors`` has vec_id and embedding; ``is_query`` chooses the queries among its rows. The
    curves are fitted on about ``sample_rows`` rows, chosen by a hash; every row is indexed.

    Vectors that are null, zero, of another length than most, or that hold a null or non-finite
    component take no part. Equal vectors tie, and the smaller vec_id comes first. A vec_id that
    is repeated counts once, with the smallest of its vectors, and is a query if any of its rows
    is. With fewer candidates than ``most`` all are returned; an empty table gives an empty result.
    """
    spark = vectors.sparkSession
    rows = usable(vectors.select("vec_id", "embedding", is_query.alias("is_query")))
    total, different = rows.agg(F.count("*"), F.count_distinct("vec_id")).first()
    if different < total:
        rows = rows.groupBy("vec_id").agg(F.min("embedding").alias("embedding"), F.max("is_query").alias("is_query"))
    share = int(min(1.0, sample_rows / max(total, 1)) * (1 << 30))
    sample = rows.where(F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) < share).select("embedding").collect() or rows.select("embedding").take(1)
    if not sample:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    fitted = fit_curves(np.array([r[0] for r in sample]), curves)

    def index(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                yield frame.assign(keys=list(fitted.keys(np.stack(frame["embedding"].to_numpy()))))

    regions = min(REGIONS, max(ceil(total / ROWS), spark.sparkContext.defaultParallelism))

    def along(df: DataFrame, k: int) -> DataFrame:
        keyed = df.withColumn("key", F.col("keys")[k])
        return keyed.repartitionByRange(regions, "key", "vec_id").sortWithinPartitions("key", "vec_id").drop("key")

    keyed = rows.mapInPandas(index, "vec_id long, embedding array<double>, is_query boolean, keys array<long>")
    # Kept in the order of the first curve, whose partitions are the regions that the last pass searches.
    indexed = materialize(along(keyed, 0).withColumn("region", F.spark_partition_id()))

    def neighbours(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for ids, asked, batch in blocks(frames, 2 * window):
            for start in range(0, len(ids), window):
                here = start + np.flatnonzero(asked[start : start + window])
                around = slice(max(0, start - window), start + 2 * window)
                if len(here):
                    yield nearest(batch[here], ids[here], batch[around], ids[around], most)

    found = functools.reduce(DataFrame.union, ((along(indexed, k) if k else indexed).select("vec_id", "embedding", "is_query").mapInPandas(neighbours, FOUND) for k in range(curves)))
    full = F.when(F.count("*") == most, F.max("score")).otherwise(float("inf"))
    limits = ranked(found.distinct(), most).groupBy(F.col("query_id").alias("vec_id")).agg(full.alias("limit"))
    asked = indexed.where("is_query").join(limits, "vec_id", "left").select("vec_id", "embedding", F.coalesce("limit", F.lit(float("inf"))).alias("limit"))
    asked = materialize(asked)
    found = complete(asked, asked.count(), indexed, total, most)
    return ranked(found, most).select("query_id", "rank", "vec_id", "score")


def ranked(found: DataFrame, most: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def search_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    return search(spark.read.parquet(f"{root}/embeddings.parquet"), F.col("vec_id") % 100 == 0)
