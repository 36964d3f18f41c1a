"""Continuously maintained tables from arriving events.

Each micro-batch publishes to a change log, one folder per batch id: the funnel
its own earliest dates, the monthly totals the new totals of the keys it
changed. A batch that is re-run after a failure overwrites its own folder, so
the log is exactly-once, and a restart resumes from the checkpoint without
losing or double-counting events. The maintained funnel is the earliest date
per key, the maintained totals are the latest change per key. No state has to
be loaded and saved for every shuffle partition of every batch.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reachwise.functions.columns import MONEY
from reachwise.operators import engagement as eng
from reachwise.presets import FunnelPreset

KEY_FUNNEL = ("customer_id", "campaign_id", "stage")
KEY_MONTHLY = ("account_id", "month_key")


def start_first_touch_funnel(events: DataFrame, launches: DataFrame, preset: FunnelPreset,
                             changes: str, checkpoint: str,
                             available_now: bool = True) -> StreamingQuery:
    """Maintain the earliest date per (customer, campaign, stage).

    ``events`` is a streaming DataFrame of message events and ``launches`` a
    static table. Each batch logs one minimum per key, and the least of them
    counts: a repeated delivery cannot lower it and a late event with an
    earlier capture date does, so the result does not depend on arrival order.
    """
    campaigns = eng.funnel_campaigns(launches, preset)

    def write(batch: DataFrame, batch_id: int) -> None:
        (eng.funnel_first_touch(batch, campaigns, preset)
         .write.mode("overwrite").parquet(os.path.join(changes, f"batch_id={batch_id}")))

    writer = (events.writeStream.queryName("first_touch_funnel").option("checkpointLocation", checkpoint)
              .foreachBatch(write))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def latest(changes: DataFrame, keys) -> DataFrame:
    """The last change per key (the largest batch id wins)."""
    others = [c for c in changes.columns if c not in (*keys, "batch_id")]
    return (changes.groupBy(*keys)
            .agg(F.max_by(F.struct(*others), F.col("batch_id")).alias("_v"))
            .select(*keys, "_v.*"))


def _merged(changes: DataFrame, keys) -> DataFrame:
    """One row per key: the funnel's earliest date, or the last change of the totals."""
    if tuple(keys) == KEY_FUNNEL:
        return changes.groupBy(*keys).agg(F.min("first_date").alias("first_date"))
    return latest(changes, keys)


def _snapshot(spark: SparkSession, snapshots: str | None) -> tuple[DataFrame | None, int]:
    """The newest snapshot (as change rows at its batch id) and that batch id."""
    if not snapshots:
        return None, -1
    try:
        found = spark.read.parquet(snapshots)
    except AnalysisException:
        return None, -1
    upto = found.agg(F.max("upto")).first()[0]
    if upto is None:
        return None, -1
    snap = found.where(F.col("upto") == upto).withColumnRenamed("upto", "batch_id")
    return snap, int(upto)


def current(spark: SparkSession, changes: str, keys, snapshots: str | None = None) -> DataFrame:
    """The maintained table: the newest snapshot merged with later changes.

    Only change batches after the snapshot are read (``batch_id`` is the
    partition column, so older batches are pruned from the scan).
    """
    snap, upto = _snapshot(spark, snapshots)
    log = spark.read.parquet(changes)
    tail = log.where(F.col("batch_id") > upto) if snap is not None else log
    rows = tail if snap is None else snap.unionByName(tail.select(*snap.columns))
    return _merged(rows, keys)


def compact(spark: SparkSession, changes: str, keys, snapshots: str) -> str:
    """Write the current table as a new snapshot ``<snapshots>/upto=<batch>``.

    Readers then merge the snapshot with later batches only, so reading the
    maintained table costs the table size plus the recent changes, not the
    whole history of changes. Earlier snapshots and batches are left in place.
    """
    upto = spark.read.parquet(changes).agg(F.max("batch_id")).first()[0]
    rows = current(spark, changes, keys, snapshots)
    path = os.path.join(snapshots, f"upto={int(upto)}")
    rows.write.mode("errorifexists").parquet(path)
    return path


def first_touch_funnel_table(spark: SparkSession, changes: str, launches: DataFrame,
                             preset: FunnelPreset, snapshots: str | None = None) -> DataFrame:
    """The maintained funnel: latest first dates, the date cut, campaign names."""
    firsts = current(spark, changes, KEY_FUNNEL, snapshots)
    kept = firsts.where(F.col("first_date") >= F.lit(preset.since))
    campaigns = eng.funnel_campaigns(launches, preset)
    return kept.join(campaigns, "campaign_id").select(
        "customer_id", "first_date", "campaign_id", "stage", "campaign_name",
        F.col("onboarding_group").alias("campaign_group"))


POSTED = "txn_id long, account_id string, amount decimal(18,2), batch_id long, month_key string"


def start_monthly_spend(txns: DataFrame, posted: str, changes: str, checkpoint: str,
                        types=("SCH",), available_now: bool = True) -> StreamingQuery:
    """Maintain scheme spend and distinct transactions per account and month.

    ``txns`` is a streaming DataFrame of posted transactions, in any order. Each
    batch is stored under ``posted`` by month; then the totals of the accounts
    and months in it are computed again from all stored batches, each txn_id
    once. So neither a late posting nor a copy that arrives much later is lost
    or counted twice, and a batch only reads the months that it touches.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        folder = os.path.join(posted, f"batch_id={batch_id}")
        (batch.where(F.col("txn_type").isin(list(types)))
         .select("txn_id", "account_id", F.col("amount").cast(MONEY).alias("amount"),
                 F.date_format("txn_date", "yyyyMM").alias("month_key"))
         .write.mode("overwrite").partitionBy("month_key").parquet(folder))
        stored = (spark.read.schema(POSTED).parquet(posted)
                  .where(F.col("batch_id") <= batch_id))  # a batch that is run again sees no later one
        touched = stored.where(F.col("batch_id") == batch_id).select(*KEY_MONTHLY).distinct()
        months = [r[0] for r in touched.select("month_key").distinct().collect()]
        (stored.where(F.col("month_key").isin(months)).join(touched, list(KEY_MONTHLY), "left_semi")
         .dropDuplicates(["txn_id"]).groupBy(*KEY_MONTHLY)
         .agg(F.sum("amount").alias("sch_amount"), F.count(F.lit(1)).alias("sch_count"))
         .write.mode("overwrite").parquet(os.path.join(changes, f"batch_id={batch_id}")))

    writer = (txns.writeStream.queryName("monthly_spend").option("checkpointLocation", checkpoint)
              .foreachBatch(write))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def monthly_spend_table(spark: SparkSession, changes: str, snapshots: str | None = None) -> DataFrame:
    """The maintained monthly totals: the latest change per account and month."""
    rows = current(spark, changes, KEY_MONTHLY, snapshots)
    return rows.select("account_id", "month_key", F.col("sch_amount").cast(MONEY).alias("sch_amount"),
                       F.col("sch_count").cast("long").alias("sch_count"))
