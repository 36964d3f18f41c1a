"""How customers move through the onboarding campaigns, and how many each message reaches."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reachwise import presets as P
from reachwise.operators import engagement as eng
from reachwise.plans.delivery import landing_root
from reachwise.sources.tables import Tables

#: Hours after which the next stage no longer belongs to the same path.
PAUSE = 168
#: Base-2 logarithm of a sketch's registers: estimates are about 0.6% off.
SKETCH_SIZE = 15
REPORT_MONTHS = ("202308", "202309", "202310", "202311", "202312", "202401")


def stage_times(events: DataFrame, campaigns: DataFrame, preset: P.FunnelPreset) -> DataFrame:
    """When each customer first reached each stage of a campaign, from the preset's first day on."""
    kept = events.where(eng.not_test("customer_id", preset.test_pattern)).join(
        campaigns.select("campaign_id").distinct(), "campaign_id", "left_semi")
    staged = kept.select("customer_id", "campaign_id", "captured_at", F.explode(eng.funnel_stages(preset)).alias("stage"))
    return (staged.groupBy("customer_id", "campaign_id", "stage").agg(F.min("captured_at").alias("reached_at"))
            .where(F.to_date("reached_at") >= F.lit(preset.since)))


def stage_paths(times: DataFrame, pause: int = PAUSE) -> DataFrame:
    """Each customer's stages in order, up to the first pause of more than ``pause`` hours.

    Only one row per stage is gathered for a customer, however many events there were.
    """
    steps = F.sort_array(F.collect_list(F.struct("reached_at", "stage")))
    late = F.transform("_steps", lambda step, k: (k > 0) & (
        step["reached_at"] > F.get("_steps", k - 1)["reached_at"] + F.expr(f"interval {int(pause)} hours")))
    stages, broken = F.col("_steps.stage"), F.array_position(F.transform("_late", lambda x: F.coalesce(x, F.lit(False))), True)
    within = F.when(broken > 0, F.slice(stages, F.lit(1), (broken - 1).cast("int"))).otherwise(stages)
    return (times.groupBy("customer_id", "campaign_id").agg(steps.alias("_steps")).withColumn("_late", late)
            .select("customer_id", "campaign_id", F.array_join(within, " > ").alias("path")))


def journey_paths(spark: SparkSession, root: str) -> DataFrame:
    """How many customers pass the stages of each onboarding campaign in which order."""
    t = Tables(spark, root)
    times = stage_times(t.message_events, eng.funnel_campaigns(t.campaign_launches, P.FUNNEL), P.FUNNEL)
    counts = stage_paths(times).groupBy("campaign_id", "path").agg(F.count(F.lit(1)).alias("customers"))
    everyone = F.sum("customers").over(Window.partitionBy("campaign_id"))
    return counts.withColumn("share", F.col("customers") / everyone)


def store_reach(events: DataFrame, target: str, delivery: str) -> None:
    """Summarise a delivery's sent messages, per day and campaign, beside those of earlier ones.

    Reads none of the earlier events. Storing a delivery again replaces its own summaries.
    """
    sent = events.where((F.col("event_kind") == "SENT") & eng.not_test("customer_id", P.FUNNEL.test_pattern))
    days = sent.groupBy(F.to_date("captured_at").alias("day"), "campaign_id").agg(
        F.hll_sketch_agg("customer_id", F.lit(SKETCH_SIZE)).alias("customers"))
    (days.withColumn("delivery", F.lit(delivery)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("delivery").parquet(target))


def reach(sketches: DataFrame, *groups: str | Column) -> DataFrame:
    """About how many different customers the summaries of each group cover together.

    Filter ``sketches`` by day and campaign first; without groups the answer is one row.
    """
    return sketches.groupBy(*groups).agg(F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("customers"))


def reach_sketches(spark: SparkSession, root: str, months: Sequence[str] = REPORT_MONTHS) -> DataFrame:
    """Customers sent a message in every range of months, per campaign and over all (NULL)."""
    target = os.path.join(landing_root(spark, root), "reach_sketches")
    store_reach(Tables(spark, root).message_events, target, "all")
    month = F.date_format("day", "yyyyMM")
    by_month = (spark.read.parquet(target).where(month.isin(list(months)))
                .withColumn("campaign_id", F.explode(F.array("campaign_id", F.lit(None))))
                .groupBy("campaign_id", month.alias("month")).agg(F.hll_union_agg("customers").alias("customers")))
    ranges = F.array(*[F.struct(F.lit(a).alias("first_month"), F.lit(b).alias("last_month"))
                       for a in months for b in months if a <= b])
    covering = F.filter(ranges, lambda r: F.col("month").between(r["first_month"], r["last_month"]))
    return reach(by_month.select("campaign_id", "customers", F.inline(covering)), "campaign_id", "first_month", "last_month")

