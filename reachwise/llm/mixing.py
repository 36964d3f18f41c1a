"""Mixing sources to target weights with a time-varying curriculum.

Every source has a weight schedule over training progress. Its integral sets the source's
share of the mix; inverting the cumulative token demand places each document at a training
position, and a range sort by position gives the training order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reachwise.llm.common import nested

#: Weights at the start, middle and end of training; sources take them in turn by name. They
#: integrate to 5, 2 and 1: the first kind fades while the others grow.
CURRICULUM = ((7.5, 5.0, 2.5), (1.0, 2.0, 3.0), (0.5, 1.0, 1.5))
WORD = r"[^\x20\x09-\x0D]+"
SLICE_BITS = 10


def word_count(text: Column) -> Column:
    """Number of runs without ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cumulative_demand(weights: Sequence[float]) -> list[float]:
    """Integral of a piecewise linear schedule from 0 to each of its evenly spaced knots."""
    step, total = 1 / (len(weights) - 1), [0.0]
    for a, b in zip(weights, weights[1:]):
        total.append(total[-1] + step * (a + b) / 2)
    return total


def progress_at(share: Column, weights: Column, demand: Column, knots: int) -> Column:
    """Training progress (0 to 1) at which a source has met ``share`` of its demand.

    Inverts the integral: finds the schedule's segment, then solves its quadratic in the form
    that also holds for a constant weight.
    """
    step = 1 / (knots - 1)
    wanted = share * F.element_at(demand, -1)
    segment = F.least(F.size(F.filter(demand, lambda d: d <= wanted)), F.lit(knots - 1))
    rest = wanted - F.element_at(demand, segment)
    start, end = F.element_at(weights, segment), F.element_at(weights, segment + 1)
    root = F.sqrt(F.greatest(start * start + 2 * rest * (end - start) / step, F.lit(0.0)))
    within = F.when(start + root > 0, 2 * rest / (start + root)).otherwise(0.0)
    return (segment - 1) * step + F.least(within, F.lit(step))


def source_targets(
    totals: DataFrame, curriculum: Sequence[Sequence[float]] = CURRICULUM, max_repeats: int = 3
) -> DataFrame:
    """Token target of every source; ``totals`` has one row per source (source, source_size).

    Sources take the curriculum's schedules in turn by name, an empty name last.

    The targets share the sum of all sizes by schedule integral. None exceeds ``max_repeats``
    times its source: with sources sorted by how soon they reach that limit, the limited ones
    come first, and the first other one fixes the words per unit of weight for the rest.
    """
    kinds = len(curriculum)
    by_name = [F.col("source") == "", F.col("source")]
    kind = (F.row_number().over(Window.orderBy(*by_name)) - 1) % kinds + 1
    pick = lambda values: F.element_at(F.array(*(F.lit(v) for v in values)), F.col("kind"))
    arrays = lambda rows: F.array(*(F.array(*(F.lit(float(x)) for x in r)) for r in rows))
    demands = [cumulative_demand(w) for w in curriculum]
    everything = Window.partitionBy()
    before = Window.orderBy(F.col("most") / F.col("weight"), *by_name).rowsBetween(
        Window.unboundedPreceding, -1
    )
    earlier = lambda c: F.coalesce(F.sum(c).over(before), F.lit(0.0))
    return (
        totals.withColumn("kind", kind)
        .withColumn("weight", pick([d[-1] for d in demands]))
        .withColumn("most", F.col("source_size").cast("double") * max_repeats)
        .withColumn(
            "rate",
            (F.sum("source_size").over(everything) - earlier("most"))
            / (F.sum("weight").over(everything) - earlier("weight")),
        )
        .withColumn("rate", F.max(F.when(F.col("most") > F.col("rate") * F.col("weight"), F.col("rate"))).over(everything))
        .select(
            "source",
            "source_size",
            F.coalesce(F.least("most", F.col("rate") * F.col("weight")), "most").alias("target"),
            F.element_at(arrays(curriculum), F.col("kind")).alias("weights"),
            F.element_at(arrays(demands), F.col("kind")).alias("demand"),
        )
    )


def mix(
    docs: DataFrame,
    curriculum: Sequence[Sequence[float]] = CURRICULUM,
    max_repeats: int = 3,
    size: Column | None = None,
) -> DataFrame:
    """Decide how often, and when in training, each document is used.

    Returns ``doc`` (the input row), ``size``, ``source_size``, ``target``, ``taken`` (words
    used, repeats counted) and ``positions``, one training position in [0, 1] per use.

    A source's documents stand in a row ordered by a hash of their id; the source is read from
    its start, again and again, until the target is met. A copy is used when its middle lies
    before the target, so a source's total is off by half a document at most. The running
    total is taken within 1,024 hash slices per source, so a source of any size is spread out.

    Null texts and empty texts have size 0 and are not used (``positions`` is empty). A null
    source is a source of its own, last in the order. Repeated rows count each time. An empty
    table gives an empty result.
    """
    knots = len(curriculum[0])
    order = F.shiftrightunsigned(F.xxhash64(F.col("doc_id"), F.lit("mix")), 1)
    # Never null, so that the join below needs no other partitioning than the running total.
    source = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))
    rows = nested(docs, id=F.col("doc_id"), source=source, size=word_count(F.col("text")) if size is None else size, order=order)
    rows = rows.withColumn("slice", F.shiftright("order", 63 - SLICE_BITS).cast("int"))
    sums = rows.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    targets = source_targets(sums.groupBy("source").agg(F.sum("slice_size").alias("source_size")), curriculum, max_repeats)
    so_far = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select("source", "slice", F.coalesce(F.sum("slice_size").over(so_far), F.lit(0)).alias("offset"))
    within = Window.partitionBy("source", "slice").orderBy("order", "id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("ahead", F.coalesce(F.sum("size").over(within), F.lit(0)))
    joined = placed.join(offsets.join(targets, "source"), ["source", "slice"])
    first = F.col("offset") + F.col("ahead")
    starts = F.transform(F.sequence(F.lit(0), F.lit(max_repeats - 1)), lambda n: n * F.col("source_size") + first)
    used = F.when(F.col("size") > 0, F.filter(starts, lambda s: s + F.col("size") / 2 < F.col("target")))
    position = lambda s: progress_at(F.least(s / F.col("target"), F.lit(1.0)), F.col("weights"), F.col("demand"), knots)
    return joined.withColumn("used", F.coalesce(used, F.array().cast("array<bigint>"))).select(
        "doc",
        "size",
        "source_size",
        "target",
        (F.size("used") * F.col("size")).alias("taken"),
        F.transform("used", position).alias("positions"),
    )


def training_order(mixed: DataFrame) -> DataFrame:
    """The documents in training order, one row per use, with their own columns only.

    Documents at the same position, such as the first of every source, come by doc_id.
    """
    return mixed.select("doc", F.explode("positions").alias("position")).orderBy("position", "doc.doc_id").select("doc.*")


def mix_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix weighted by source takes, in training order."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    mixed = mix(sized, size=F.col("size"))
    first = F.element_at(F.col("positions"), 1)
    return mixed.select(
        "doc.doc_id", "size", "source_size", "target", "taken", F.when(F.size("positions") > 0, first).alias("first_position")
    ).orderBy(F.col("first_position").asc_nulls_last(), "doc_id")
