"""Spend-and-get audiences built from a campaign's definition alone."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachwise.functions.columns import MONEY, ceil_to_step, first_true
from reachwise.operators import audit
from reachwise.operators import eligibility as elig
from reachwise.operators import experiments as exp
from reachwise.operators import spend
from reachwise.plans.checks import SPEND_AND_GET_SEEDS
from reachwise.plans.delivery import replace_audience
from reachwise.presets import CampaignMeta, d
from reachwise.session import materialize
from reachwise.sources.tables import Tables


@dataclass(frozen=True)
class Tier:
    """Accounts whose baseline is at least ``least``, unless an earlier tier has them."""

    name: str
    least: int | None
    uplift: int
    offer: int


@dataclass(frozen=True)
class CampaignDefinition:
    """All that tells one spend-and-get campaign from another; tiers from the highest down."""

    name: str
    product: str
    dates: CampaignMeta
    rules: tuple[str, ...]
    window: tuple[dt.date, dt.date]
    units: tuple[int, ...]
    tiers: tuple[Tier, ...]
    step: int
    cap: int
    holdout: str


AUTUMN = CampaignDefinition(
    name="autumn_audience", product="B",
    dates=CampaignMeta(5101, d("2024-02-05"), d("2024-03-03"), d("2024-02-06")),
    rules=("inactive", "not_marketable", "missing_contact"),
    window=(d("2023-08-01"), d("2024-01-31")), units=(161,),
    tiers=(Tier("HIGH", 1500, 800, 80), Tier("MID", 500, 400, 40), Tier("LOW", None, 200, 20)),
    step=50, cap=4000, holdout="0.25")

COLUMNS = ("customer_id", "product", "product_variant", "tier", "target", "offer", "campaign_id",
           "expiry_date", "campaign_start", "campaign_end", "control_group", "offer_activated",
           "spend_qualified")


def build_audience(t: Tables, c: CampaignDefinition) -> DataFrame:
    """The campaign's real rows: eligible accounts with tier, target, offer and holdout."""
    exp.validate_dates(c.dates)
    flagged = elig.exclusion_flags(elig.account_base(t.account_profile, None, (c.product,)))
    eligible = elig.eligible_base(flagged, c.rules)
    purchases = spend.scheme_purchases(t.card_txns, c.window, c.units)
    baseline = spend.active_month_average(purchases, ["account_id"]).select("account_id", "avg_monthly")
    average = F.coalesce("avg_monthly", F.lit(0).cast(MONEY))
    of_tier = lambda field: first_true([
        (F.lit(True) if tier.least is None else average >= tier.least, getattr(tier, field)) for tier in c.tiers])
    target = ceil_to_step((average + of_tier("uplift")).cast(MONEY), c.step)
    tiered = materialize(eligible.join(baseline, "account_id", "left").select(
        F.col("account_id").alias("customer_id"), "product", "product_variant", of_tier("name").alias("tier"),
        F.least(target, F.lit(c.cap).cast(MONEY)).cast(MONEY).alias("target"),
        of_tier("offer").cast("int").alias("offer"), F.lit(c.dates.campaign_id).cast("long").alias("campaign_id"),
        F.lit(c.dates.expiry).alias("expiry_date"), F.lit(c.dates.start).alias("campaign_start"),
        F.lit(c.dates.end).alias("campaign_end"), F.lit("").alias("offer_activated"),
        F.lit("").alias("spend_qualified")))
    held = exp.stratified_holdout(tiered, ["customer_id"], ["tier"], c.holdout, f"{c.name}:holdout")
    return held.select(*COLUMNS)


def run_campaign(spark: SparkSession, root: str, c: CampaignDefinition) -> DataFrame:
    """Replace the campaign's audience table, unless a check fails; returns the audience without seeds.

    The waterfall and the checks are stored beside it.
    """
    t = Tables(spark, root)
    real = materialize(build_audience(t, c))
    flagged = elig.exclusion_flags(elig.account_base(t.account_profile, None, (c.product,)))
    waterfall = elig.waterfall_report(elig.waterfall_reason(flagged, c.rules), c.rules)
    salts = tuple(f"{c.name}:seed{n}" for n in (2, 3, 4))
    seeds = exp.append_seeds(exp.spend_and_get_seeds(real, ["tier"], ["customer_id"], salts),
                             ("scenario", "tier", "control_group"))
    checks_of = lambda _, audience: audit.audience_checks(
        audience, waterfall, keys=["customer_id"], stratum="tier", fraction=c.holdout, required=["tier", "target"],
        seed_groups=["tier"], expected_seeds=SPEND_AND_GET_SEEDS, step=c.step, cap=c.cap)
    stored = replace_audience(real.unionByName(seeds.select(*COLUMNS)), waterfall, checks_of, t, c.name)
    return stored.where(~F.col("customer_id").startswith("TEST_"))


def campaign_from_definition(spark: SparkSession, root: str) -> DataFrame:
    """The audience of the autumn campaign for product B."""
    return run_campaign(spark, root, AUTUMN)
