"""Spend-and-get rewards, followed while transactions are still being posted.

Each micro-batch stores the transactions that count towards an offer, computes
the days of their customers again and grants the rewards that are newly earned.
Both logs have one folder per batch id, so a batch that is run again overwrites
its own. The logs are all that is kept: no state has to be loaded and saved for
every shuffle partition of every batch.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reachwise.functions.columns import MONEY

OFFER = ("customer_id", "campaign_id", "offer", "target", "campaign_start", "campaign_end")
#: The part of an offer that decides which transactions count.
PERIOD = ("customer_id", "campaign_id", "campaign_start", "campaign_end")
COUNTED = "txn_id long, customer_id string, txn_date date, amount decimal(18,2), campaign_start date, campaign_end date, batch_id long, campaign_id long"
GRANTS = "customer_id string, offer int, target decimal(18,2), campaign_start date, campaign_end date, batch_id long, campaign_id long"


def reward_offers(attributes: DataFrame, contacts: DataFrame) -> DataFrame:
    """The offers made to treatment customers, with the first day on which each was activated.

    Any activation by the customer within the campaign counts, whatever its channel.
    """
    offers = attributes.where((F.col("control_group") == "N") & F.col("offer").isNotNull() & F.col("target").isNotNull()
                              & ~F.col("customer_id").startswith("TEST")).select(*OFFER).distinct()
    days = contacts.select("customer_id", F.to_date("activated_at").alias("activated_on")).where("activated_on is not null").distinct()
    firsts = (offers.select(*PERIOD).distinct().join(days, "customer_id")
              .where(F.col("activated_on").between(F.col("campaign_start"), F.col("campaign_end")))
              .groupBy(*PERIOD).agg(F.min("activated_on").alias("activated_on")))
    return offers.join(firsts, list(PERIOD), "left").select(*OFFER, "activated_on")


def day_totals(counted: DataFrame) -> DataFrame:
    """What each customer spent per campaign and day, every transaction once."""
    return (counted.dropDuplicates(["txn_id", *PERIOD]).groupBy(*PERIOD, "txn_date")
            .agg(F.sum("amount").alias("amount")))


def progress(offers: DataFrame, days: DataFrame) -> DataFrame:
    """Spend of every offer so far, and the days on which its target was reached and its reward earned.

    ``days`` has one total per customer, campaign and day, so the running sum of an
    offer passes over no more rows than its campaign has days.
    """
    so_far = F.sum("amount").over(Window.partitionBy(*OFFER).orderBy("txn_date"))
    spent = (offers.select(*OFFER).join(days, list(PERIOD)).withColumn("so_far", so_far)
             .groupBy(*OFFER).agg(F.sum("amount").alias("spend"),
                                  F.min(F.when(F.col("so_far") >= F.col("target"), F.col("txn_date"))).alias("reached_on")))
    earned = F.when(F.col("reached_on").isNotNull() & F.col("activated_on").isNotNull(), F.greatest("reached_on", "activated_on"))
    return offers.join(spent, list(OFFER), "left").select(
        *OFFER, F.coalesce("spend", F.lit(0)).cast(MONEY).alias("spend"), "reached_on", "activated_on", earned.alias("earned_on"))


def _logged(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A log's rows; none before its first batch."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _write(rows: DataFrame, path: str, batch_id: int) -> None:
    rows.write.mode("overwrite").partitionBy("campaign_id").parquet(os.path.join(path, f"batch_id={batch_id}"))


def start_reward_tracking(txns: DataFrame, offers: DataFrame, counted: str, grants: str, checkpoint: str,
                          types=("SCH",), available_now: bool = True) -> StreamingQuery:
    """Count posted transactions towards the offers and grant each reward once.

    ``txns`` is a streaming DataFrame of posted transactions in any order,
    ``offers`` the table of :func:`reward_offers`. A repeated delivery is
    counted once and a late posting revises its own day. ``counted`` and
    ``grants`` are the folders of the two logs. Both are partitioned by
    campaign, and a batch reads only the campaigns to which it adds.
    """
    periods = offers.select(*PERIOD).distinct()

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        _write(batch.where(F.col("txn_type").isin(list(types)) & (F.col("amount") > 0))
               .select("txn_id", F.col("account_id").alias("customer_id"), "txn_date", F.col("amount").cast(MONEY).alias("amount"))
               .join(periods, "customer_id").where(F.col("txn_date").between(F.col("campaign_start"), F.col("campaign_end"))),
               counted, batch_id)
        logged = _logged(spark, counted, COUNTED).where(F.col("batch_id") <= batch_id)  # a batch that is run again sees no later one
        changed = logged.where(F.col("batch_id") == batch_id).select(*PERIOD).distinct()
        campaigns = [r[0] for r in changed.select("campaign_id").distinct().collect()]
        if not campaigns:
            return
        running = F.col("campaign_id").isin(campaigns)
        current = day_totals(logged.where(running).join(changed, list(PERIOD), "left_semi"))
        earned = progress(offers.where(running), current).where("earned_on is not null").select(*OFFER)
        granted = _logged(spark, grants, GRANTS).where(running & (F.col("batch_id") < batch_id))
        _write(earned.join(granted, list(OFFER), "left_anti"), grants, batch_id)

    writer = txns.writeStream.queryName("reward_tracking").option("checkpointLocation", checkpoint).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def reward_table(spark: SparkSession, offers: DataFrame, counted: str, grants: str) -> DataFrame:
    """Every offer with its spend, its dates and the reward granted for it, 0 if none."""
    current = day_totals(_logged(spark, counted, COUNTED))
    granted = _logged(spark, grants, GRANTS).select(*OFFER, F.col("offer").alias("reward"))
    return progress(offers, current).join(granted, list(OFFER), "left").withColumn("reward", F.coalesce("reward", F.lit(0)))
