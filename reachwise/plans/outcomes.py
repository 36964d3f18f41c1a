"""What campaigns led to: spend and responses, deliveries against plans, and leaked test rows."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachwise.functions.columns import MONEY
from reachwise.operators.spend import distinct_transactions
from reachwise.plans import onboarding, reports
from reachwise.sources import sinks
from reachwise.sources.tables import Tables

AUDIENCE_KEY = ("customer_id", "campaign_id", "segment", "target", "control_group",
                "campaign_start", "campaign_end")


def _flag(condition) -> F.Column:
    return F.when(condition, "Y").otherwise("N")


def build_outcomes(t: Tables) -> DataFrame:
    """Spend, opening, activation and qualification of every distinct audience row.

    Spend is first summed per account and day, in which form a very active
    account is small, and only then joined to the campaigns' date ranges.
    """
    audience = t.campaign_attributes.select(*AUDIENCE_KEY).distinct()
    spent = [distinct_transactions(x.where((F.col("txn_type") == "SCH") & (F.col("amount") > 0)))
             .select("account_id", "txn_date", "amount") for x in (t.card_txns, t.followup_txns)]
    daily = (spent[0].unionByName(spent[1]).groupBy(F.col("account_id").alias("customer_id"), "txn_date")
             .agg(F.sum("amount").alias("amount")))
    campaigns = audience.select("customer_id", "campaign_start", "campaign_end").distinct()
    after = F.datediff("txn_date", "campaign_end")
    spans = {"spend_to_date": F.col("txn_date").between(F.col("campaign_start"), F.col("campaign_end")),
             **{f"spend_post{n}": after.between(1, n) for n in (30, 60, 90)}}
    window = ["customer_id", "campaign_start", "campaign_end"]
    spend = campaigns.join(daily, "customer_id").groupBy(*window).agg(
        *[F.sum(F.when(cond, F.col("amount"))).alias(name) for name, cond in spans.items()])
    inside = lambda c: F.to_date(c).between(F.col("campaign_start"), F.col("campaign_end"))
    responses = (campaigns.join(t.contact_history.select("customer_id", "channel", "opened_at", "activated_at"),
                                "customer_id").groupBy(*window)
                 .agg(F.max(inside("opened_at") & (F.col("channel") == "EMAIL")).alias("opened"),
                      F.max(inside("activated_at")).alias("activated")))
    joined = audience.join(spend, window, "left").join(responses, window, "left")
    money = {name: F.coalesce(name, F.lit(0)).cast(MONEY) for name in spans}
    qualified = F.col("spend_to_date") >= F.col("target")
    return joined.withColumns(money).select(
        *AUDIENCE_KEY, *spans, _flag(F.col("spend_to_date") > 0).alias("spent"),
        _flag(qualified).alias("spend_qualified"), _flag(F.col("opened")).alias("email_opened"),
        _flag(F.col("activated")).alias("offer_activated"),
        _flag(F.col("activated") & qualified).alias("offer_qualified"))


def campaign_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Measure every audience row's outcomes and replace the outcome table."""
    return sinks.publish(build_outcomes(Tables(spark, root)), "campaign_outcomes")


def measured_attributes(t: Tables, outcomes: DataFrame) -> DataFrame:
    """The campaigns' audience rows with ``outcomes``, such as the outcome table, in place of their stored ones.

    Pass them to the engagement reports to have these read what was measured.
    """
    stored = t.campaign_attributes
    same = [stored[c].eqNullSafe(outcomes[c]) for c in AUDIENCE_KEY]
    measured = set(outcomes.columns) - set(AUDIENCE_KEY)
    return stored.join(outcomes, reduce(and_, same)).select(
        *[(outcomes if c in measured else stored)[c] for c in stored.columns])


def delivery_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Customers per campaign and control flag who were reached, bounced, skipped or not contacted."""
    t = Tables(spark, root)
    key = ["customer_id", "campaign_id", "control_group", "campaign_start", "campaign_end"]
    audience = t.campaign_attributes.where(~F.col("customer_id").startswith("TEST")).select(*key).distinct()
    contacts = t.contact_history.select(
        F.col("customer_id").alias("contacted"), F.to_date(F.coalesce("sent_at", "skipped_at")).alias("day"),
        F.when(F.col("sent_at").isNull(), 1).when(F.col("bounced_at").isNotNull(), 2).otherwise(3).alias("rank"))
    best = (audience.join(contacts, (F.col("customer_id") == F.col("contacted"))
                          & F.col("day").between(F.col("campaign_start"), F.col("campaign_end")), "left")
            .groupBy(*key).agg(F.coalesce(F.max("rank"), F.lit(0)).alias("rank")))
    names = F.array(*[F.lit(x) for x in ("not_contacted", "skipped", "bounced", "reached")])
    group = ["campaign_id", "control_group"]
    counts = best.groupBy(*group, F.get(names, F.col("rank")).alias("outcome")).agg(F.count("*").alias("customers"))
    totals = best.groupBy(*group).agg(F.count("*").alias("total"))
    return counts.join(totals, group).select(
        *group, "outcome", "customers", (F.col("customers") / F.col("total")).alias("share"))


def seed_leak_by_campaign(spark: SparkSession, root: str) -> DataFrame:
    """Test and NULL customers per report and campaign, to find the export that leaked them."""
    built = {"seasonal_report": reports.seasonal_report_rows, "travel_report": reports.travel_report_rows,
             "rate_report": reports.rate_report_rows, "onboarding_funnel": onboarding.onboarding_funnel_rows}
    parts = []
    for name, rows in built.items():
        customer = F.col("customer_id")
        is_test = customer.contains("TEST") if name == "onboarding_funnel" else customer.startswith("TEST")
        parts.append(rows(spark, root).groupBy(F.lit(name).alias("report"), "campaign_id").agg(
            F.count("*").alias("rows"), F.count_if(is_test).alias("test_rows"),
            F.count_if(customer.isNull()).alias("null_rows")))
    first, *others = parts
    for part in others:
        first = first.unionByName(part)
    return first
