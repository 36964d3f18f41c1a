"""Campaign engagement reports and their dashboard counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachwise import presets as P
from reachwise.operators import engagement as eng
from reachwise.plans.onboarding import onboarding_funnel_rows
from reachwise.sources.tables import Tables


def parse_campaign_name(spark: SparkSession, root: str) -> DataFrame:
    """Type, group and onboarding group of each distinct campaign name."""
    names = Tables(spark, root).campaign_launches.select("campaign_name").distinct()
    return eng.parse_campaign_name(names)


def select_campaigns(spark: SparkSession, root: str) -> DataFrame:
    """Travel campaigns whose latest accepted launch falls in the window."""
    return eng.select_campaigns(Tables(spark, root).campaign_launches, P.TRAVEL_LAUNCHES)


def contact_events(spark: SparkSession, root: str) -> DataFrame:
    """Seasonal email and SMS contacts as dated stage events."""
    pre = P.SEASONAL_REPORT
    contacts = eng.select_contacts(Tables(spark, root).contact_history, pre.strategy, pre.program,
                                   pre.send_window)
    return eng.stage_events(contacts, P.EMAIL_STAGES, P.SMS_STAGES)


def offer_labels(spark: SparkSession, root: str) -> DataFrame:
    """Readable offer name per seasonal tier and offer."""
    pre = P.SEASONAL_REPORT
    return eng.offer_labels(Tables(spark, root).campaign_attributes, pre.campaign_ids, pre.labels)


def drop_test_rows(spark: SparkSession, root: str) -> DataFrame:
    """Campaign attribute rows without seeds or missing ids."""
    attrs = Tables(spark, root).campaign_attributes
    return eng.drop_test_rows(attrs).select("customer_id", "campaign_id", "segment", "control_group")


def attribute_engagement(spark: SparkSession, root: str) -> DataFrame:
    """Seasonal audience rows with their in-window events and silent controls."""
    t = Tables(spark, root)
    pre = P.SEASONAL_REPORT
    contacts = eng.select_contacts(t.contact_history, pre.strategy, pre.program, pre.send_window)
    events = eng.stage_events(contacts, P.EMAIL_STAGES, P.SMS_STAGES)
    contacted = eng.contacted_customers(contacts, P.EMAIL_STAGES, P.SMS_STAGES)
    engaged = eng.attribute_engagement(t.campaign_attributes, events, pre.campaign_ids,
                                       contacted=contacted)
    return engaged.select("customer_id", "campaign_id", "stage", "event_date", "segment",
                          "control_group", "campaign_start", "campaign_end", "days_to_action")


def seasonal_report_rows(spark: SparkSession, root: str, attributes: DataFrame | None = None) -> DataFrame:
    """The seasonal engagement report as built, not yet published.

    ``attributes`` are the audience rows with their outcomes: by default those stored with the
    campaign, or freshly measured ones (see ``outcomes.measured_attributes``).
    """
    t = Tables(spark, root)
    return eng.campaign_report(t.campaign_attributes if attributes is None else attributes, t.contact_history, P.SEASONAL_REPORT,
                               P.EMAIL_STAGES, P.SMS_STAGES)


def travel_report_rows(spark: SparkSession, root: str, attributes: DataFrame | None = None) -> DataFrame:
    """The travel engagement report as built, not yet published."""
    t = Tables(spark, root)
    return eng.campaign_report(t.campaign_attributes if attributes is None else attributes, t.contact_history, P.TRAVEL_REPORT,
                               P.EMAIL_STAGES, P.SMS_STAGES, t.campaign_launches,
                               P.TRAVEL_LAUNCHES)


def rate_report_rows(spark: SparkSession, root: str, attributes: DataFrame | None = None) -> DataFrame:
    """The rate engagement report as built, not yet published."""
    t = Tables(spark, root)
    report = eng.campaign_report(t.campaign_attributes if attributes is None else attributes, t.contact_history, P.RATE_REPORT,
                                 P.EMAIL_STAGES, P.SMS_STAGES)
    return report.drop("offer")


def report_stage_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct customers and rows per campaign, stage and control flag."""
    report = seasonal_report_rows(spark, root)
    return report.groupBy("campaign_id", "stage", "control_group").agg(
        F.count_distinct("customer_id").alias("customers"), F.count(F.lit(1)).alias("rows"))


def report_daily_engagement(spark: SparkSession, root: str) -> DataFrame:
    """Distinct customers per campaign, stage, control flag and event date in
    the seasonal report: the daily series behind the engagement dashboard.
    Silent control rows carry no event and are left out."""
    report = seasonal_report_rows(spark, root).where(F.col("event_date").isNotNull())
    return report.groupBy("campaign_id", "stage", "control_group", "event_date").agg(
        F.count_distinct("customer_id").alias("customers"))


def report_seed_leak_check(spark: SparkSession, root: str) -> DataFrame:
    """Seeds and NULL customers found in each report and the funnel (all 0)."""
    reports = [
        ("seasonal_report", seasonal_report_rows(spark, root), "TEST%"),
        ("travel_report", travel_report_rows(spark, root), "TEST%"),
        ("rate_report", rate_report_rows(spark, root), "TEST%"),
        ("onboarding_funnel", onboarding_funnel_rows(spark, root), "%TEST%"),
    ]
    parts = []
    for name, df, pattern in reports:
        parts.append(df.agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("customer_id").like(pattern)).alias("test_rows"),
            F.count_if(F.col("customer_id").isNull()).alias("null_rows"),
        ).select(F.lit(name).alias("report"), "rows", "test_rows", "null_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", (F.col("test_rows") == 0) & (F.col("null_rows") == 0))


def holdout_spend_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Treatment versus control size, mean post-campaign spend and spent share."""
    attrs = eng.drop_test_rows(Tables(spark, root).campaign_attributes).distinct()
    return attrs.groupBy("campaign_id", "segment", "control_group").agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg(F.col("spend_post30").cast("double")).alias("mean_post30"),
        F.avg(F.col("spend_post60").cast("double")).alias("mean_post60"),
        F.avg(F.col("spend_post90").cast("double")).alias("mean_post90"),
        (F.count_if(F.col("spent") == "Y") / F.count(F.lit(1))).cast("double").alias("spent_share"),
    )


LIFT_WINDOWS = ("spend_post30", "spend_post60", "spend_post90")


def holdout_lift(spark: SparkSession, root: str) -> DataFrame:
    """Spend lift of treatment over control per campaign, segment and window.

    For each post-campaign spend window: audience sizes with a known spend,
    the two means, their difference (lift), its Welch standard error and the
    z value. Rows are de-duplicated and seeds removed first, as in the
    holdout comparison; a side with fewer than two known spends has no
    standard error.
    """
    attrs = eng.drop_test_rows(Tables(spark, root).campaign_attributes).distinct()
    pairs = F.array(*[F.struct(F.lit(w).alias("spend_window"), F.col(w).cast("double").alias("_v"))
                      for w in LIFT_WINDOWS])
    long = attrs.select("campaign_id", "segment", "control_group", F.inline(pairs)).where(
        F.col("_v").isNotNull())
    treat, ctrl = F.col("control_group") == "N", F.col("control_group") == "Y"
    g = long.groupBy("campaign_id", "segment", "spend_window").agg(
        F.count_if(treat).alias("treatment_n"), F.count_if(ctrl).alias("control_n"),
        F.avg(F.when(treat, F.col("_v"))).alias("treatment_mean"),
        F.avg(F.when(ctrl, F.col("_v"))).alias("control_mean"),
        F.var_samp(F.when(treat, F.col("_v"))).alias("_vt"),
        F.var_samp(F.when(ctrl, F.col("_v"))).alias("_vc"))
    se = F.sqrt(F.try_divide(F.col("_vt"), F.col("treatment_n"))
                + F.try_divide(F.col("_vc"), F.col("control_n")))
    return g.select(
        "campaign_id", "segment", "spend_window", "treatment_n", "control_n", "treatment_mean",
        "control_mean", (F.col("treatment_mean") - F.col("control_mean")).alias("lift"),
        se.alias("std_error"),
        F.when(se > 0, (F.col("treatment_mean") - F.col("control_mean")) / se).alias("z"))
