"""Does a new delivery of transactions look like the ones before it?"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reachwise.operators.spend import distinct_transactions
from reachwise.session import materialize
from reachwise.sources.tables import Tables

ORDERED = ("amount",)
CATEGORIES = ("txn_type", "business_unit", "international", "entry_mode", "category", "wallet_type")


def delivery_distances(rows: DataFrame, delivery: str, ordered: Sequence[str], categories: Sequence[str]) -> DataFrame:
    """How far each delivery's values are from those of all earlier ones together, per column.

    The distance goes from 0 to 1. For ``ordered`` columns it is the largest difference between
    the two shares of rows up to any value; for ``categories`` it is half the sum of all
    differences between shares. NULL is a value of its own, below all others.

    Rows are counted per value and delivery first. All later steps work on those counts, so
    their size follows the number of different values, not that of rows. The first delivery,
    which has nothing before it, has no row.
    """
    value = lambda c: F.col(c).cast("string")
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), value(c).alias("value")) for c in (*ordered, *categories)])
    counts = materialize(rows.select(F.col(delivery).alias("delivery"), F.inline(pairs))
                         .groupBy("column_name", "value", "delivery").agg(F.count(F.lit(1)).alias("n")))
    # One small row per delivery: its size and that of all earlier ones.
    sizes, before = [], 0
    for r in counts.where(F.col("column_name") == (*ordered, *categories)[0]).groupBy("delivery").agg(
            F.sum("n").alias("n")).orderBy("delivery").collect():
        sizes += [(r["delivery"], r["n"], before)] if before else []
        before += r["n"]
    known = F.array(*[F.struct(F.lit(d).alias("delivery"), F.lit(n).cast("long").alias("rows"), F.lit(b).cast("long").alias("before"))
                      for d, n, b in sizes]).cast("array<struct<delivery: string, rows: bigint, before: bigint>>")
    seen = counts.groupBy("column_name", "value").agg(F.collect_list(F.struct("delivery", "n")).alias("_seen"))
    total = lambda keep: F.aggregate(F.filter("_seen", keep), F.lit(0).cast("long"), lambda s, x: s + x["n"])
    compared = seen.select("column_name", "value", "_seen", F.inline(known)).withColumn(
        "_apart", total(lambda x: x["delivery"] == F.col("delivery")) / F.col("rows")
        - total(lambda x: x["delivery"] < F.col("delivery")) / F.col("before"))
    keys = ["delivery", "column_name", "rows"]
    up_to = F.sum("_apart").over(Window.partitionBy("delivery", "column_name").orderBy(F.col("value").cast("decimal(38,6)").asc_nulls_first()))
    in_order = F.col("column_name").isin(list(ordered))
    furthest = compared.where(in_order).withColumn("_apart", up_to).groupBy(*keys).agg(F.max(F.abs("_apart")).alias("distance"))
    halved = compared.where(~in_order).groupBy(*keys).agg((F.sum(F.abs("_apart")) / 2).alias("distance"))
    return furthest.unionByName(halved)


def profile_drift(spark: SparkSession, root: str, most: float = 0.1, least_rows: int = 1000) -> DataFrame:
    """Columns of each month's postings that differ from all earlier months.

    A column has drifted if its distance exceeds ``most`` in a delivery of at least ``least_rows``
    rows; smaller ones differ by chance.
    """
    posted = distinct_transactions(Tables(spark, root).card_txns).withColumn("delivery", F.date_format("posted_at", "yyyyMM"))
    drifted = (F.col("distance") > most) & (F.col("rows") >= least_rows)
    return delivery_distances(posted, "delivery", ORDERED, CATEGORIES).select(
        "delivery", "column_name", "rows", "distance", drifted.alias("drifted"))


_SHARES = """
SELECT d.delivery, v.value, (SELECT count(*) FROM txns t WHERE t.delivery = d.delivery AND t.{c} IS NOT DISTINCT FROM v.value) / d.rows
  - (SELECT count(*) FROM txns t WHERE t.delivery < d.delivery AND t.{c} IS NOT DISTINCT FROM v.value) / d.before AS apart
FROM deliveries d, (SELECT DISTINCT {c} AS value FROM txns) v
"""

PROFILE_DRIFT_SQL = f"""
WITH txns AS (SELECT DISTINCT *, strftime(posted_at, '%Y%m') AS delivery FROM card_txns),
sizes AS (SELECT delivery, count(*) AS rows FROM txns GROUP BY delivery),
running AS (SELECT *, sum(rows) OVER (ORDER BY delivery) - rows AS before FROM sizes),
deliveries AS (SELECT * FROM running WHERE before > 0),
steps AS (SELECT delivery, sum(apart) OVER (PARTITION BY delivery ORDER BY value NULLS FIRST) AS apart FROM ({_SHARES.format(c='amount')})),
distances AS (
  SELECT delivery, 'amount' AS column_name, max(abs(apart)) AS distance FROM steps GROUP BY delivery
  {' '.join(f"UNION ALL SELECT delivery, '{c}', sum(abs(apart)) / 2 FROM ({_SHARES.format(c=c)}) GROUP BY delivery" for c in CATEGORIES)}
)
SELECT delivery, column_name, rows::BIGINT AS rows, distance, distance > 0.1 AND rows >= 1000 AS drifted
FROM distances JOIN deliveries USING (delivery)
"""
