"""Sharding by minimax contiguous partition: the largest shard is as small as it can be."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reachwise.llm.common import nested, unnested

#: Parts that each shard's rows are numbered in, side by side.
SLICES = 256


def smallest_capacity(sizes: np.ndarray, shards: int) -> int:
    """The smallest capacity with which ``shards`` contiguous runs hold all ``sizes``.

    Binary search; each capacity is checked greedily, filling one shard after another.
    """
    ends = np.cumsum(sizes)
    low, high = int(max(sizes.max(), -(-ends[-1] // shards))), int(ends[-1])
    while low < high:
        capacity = (low + high) // 2
        filled = 0
        for _ in range(shards):
            at = int(np.searchsorted(ends, filled + capacity, side="right"))
            filled = int(ends[at - 1]) if at else 0
        low, high = (low, capacity) if filled == ends[-1] else (capacity + 1, high)
    return low


def cut(sizes: np.ndarray, shards: int) -> np.ndarray:
    """Shard number of each size, in order, with no shard above the smallest capacity.

    Greedy filling would leave the last shards short. So each cut goes as near to an equal
    share of what remains as the capacity allows on either side.
    """
    if not len(sizes) or not sizes.sum():
        return np.zeros(len(sizes), np.int64)
    capacity, ends = smallest_capacity(sizes, shards), np.concatenate([[0], np.cumsum(sizes)])
    least = [len(sizes)]  # of each cut from the last: what follows must fit the shards that follow
    for _ in range(shards - 1):
        least.append(int(np.searchsorted(ends, ends[least[-1]] - capacity, side="left")))
    cuts = [0]
    for k in range(1, shards):
        start = ends[cuts[-1]]
        most = int(np.searchsorted(ends, start + capacity, side="right")) - 1
        share = start + (ends[-1] - start) / (shards - k + 1)
        near = int(np.searchsorted(ends, share))
        near -= near > 0 and share - ends[near - 1] <= ends[min(near, len(sizes))] - share
        cuts.append(max(cuts[-1], least[shards - k], min(near, most)))
    return np.searchsorted(cuts, np.arange(len(sizes)), side="right") - 1


def shard(
    docs: DataFrame, shards: int = 40, cells: int = 65536, order: tuple[Column, Column] | None = None
) -> DataFrame:
    """Put documents into ``shards`` shards of nearly equal bytes, equal texts together.

    Texts are ordered by hash and gathered into ``cells`` runs of that order, the atoms of the
    partition; only the cells' total sizes reach the driver, where the cuts are found. Keep
    ``cells`` at a thousand or more times ``shards``. Returns ``doc`` (the input row), ``size``
    (UTF-8 bytes plus 16), ``text_crc32``, ``shard`` and ``slot`` (gapless from 0 in a shard).

    Slots follow a hash of the ids, or ``order``: the run that a document is in, and its place in
    that run. Runs are numbered side by side, so none should hold most of a large table.

    A null text counts as an empty one. Repeated rows are placed each time. With fewer groups
    than shards some shards stay empty; an empty table gives an empty result.
    """
    spark, text = docs.sparkSession, F.coalesce(F.col("text"), F.lit(""))
    hashed = F.xxhash64(F.col("doc_id"))
    run, place = order or (F.pmod(hashed, F.lit(SLICES)).cast("int"), hashed)
    rows = nested(
        docs,
        size=F.octet_length(text).cast("long") + 16,
        text_crc32=F.crc32(text),
        cell=F.pmod(F.xxhash64(text), F.lit(cells)).cast("int"),
        slice=run,
        order=place,
        id=F.col("doc_id"),
    )
    counted = rows.groupBy("cell", "slice").agg(F.sum("size").alias("size"), F.count("*").alias("rows"))
    totals = np.zeros(cells, np.int64)
    for cell, size in counted.groupBy("cell").agg(F.sum("size")).collect():
        totals[cell] = size
    placed = [(i, int(s)) for i, s in enumerate(cut(totals, shards))]
    # One row per cell, so its size is bounded by the parameter.
    places = F.broadcast(spark.createDataFrame(placed, "cell int, shard int"))
    earlier = Window.partitionBy("shard").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        counted.join(places, "cell")
        .groupBy("shard", "slice")
        .agg(F.sum("rows").alias("rows"))
        .select("shard", "slice", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("offset"))
    )
    within = F.row_number().over(Window.partitionBy("shard", "slice").orderBy("order", "id", "cell"))
    if order is None:
        offsets = F.broadcast(offsets)  # at most shards x SLICES rows
    return (
        rows.join(places, "cell")
        .withColumn("within", within)
        .join(offsets, ["shard", "slice"])
        .select("doc", "size", "text_crc32", "shard", (F.col("offset") + F.col("within") - 1).alias("slot"))
    )


def sharded(docs: DataFrame, shards: int = 40, order: tuple[Column, Column] | None = None) -> DataFrame:
    """The documents with their ``shard`` and ``slot``."""
    return unnested(shard(docs, shards, order=order), "shard", "slot")


def written_order() -> tuple[Column, Column]:
    """The order in which a sorted table was written, for documents just read from its Parquet files."""
    name = F.col("_metadata.file_name")
    return F.regexp_extract(name, r"^part-(\d+)", 1).cast("int"), F.struct(name, F.col("_metadata.row_index"))


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """The shard and slot of every document, 40 shards of nearly equal bytes."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return shard(docs).select(
        "doc.doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
