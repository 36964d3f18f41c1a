"""The three campaign audiences and the queries behind each of their steps.

Each public function of ``(spark, root)`` reads the input tables under
``root`` and returns one step's result as a lazy DataFrame. The ``build_*``
functions take a :class:`Tables` and are shared by the steps, so a step's
output is always the same plan the full audience uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachwise import presets as P
from reachwise.functions.columns import MONEY, first_true
from reachwise.operators import eligibility as elig
from reachwise.operators import experiments as exp
from reachwise.operators import offers, spend
from reachwise.session import materialize
from reachwise.sources.tables import Tables

SCORES = spend.SCORE_COLUMNS
SEASONAL_KEYS = ("account_id", "business_unit")


# ---------------------------------------------------------------- seasonal

def seasonal_population(t: Tables, with_card: bool = True) -> DataFrame:
    """Account base of the seasonal products with flags and waterfall reason.

    The flags use profile columns only, so counting jobs skip the card join
    (``with_card=False``); card_accounts holds one row per account, so the
    left join never changes the population.
    """
    base = elig.account_base(t.account_profile, t.card_accounts if with_card else None,
                             P.SEASONAL.products)
    return elig.waterfall_reason(elig.exclusion_flags(base), P.SEASONAL.rules)


def seasonal_baseline(t: Tables) -> DataFrame:
    purchases = spend.scheme_purchases(t.card_txns, P.SEASONAL_SPEND_WINDOW, P.SEASONAL_SPEND_UNITS)
    return spend.active_month_average(purchases, SEASONAL_KEYS)


def seasonal_scores(t: Tables) -> DataFrame:
    return spend.combine_scores(t.model_scores, P.SEASONAL.score_month, P.SEASONAL.score_products)


def build_seasonal_tier(t: Tables) -> DataFrame:
    """Eligible accounts with baseline and scores (joins may fan out) and tier."""
    passed = elig.eligible_base(seasonal_population(t), P.SEASONAL.rules).select(
        "account_id", "product", "product_variant", "credit_limit_rounded", "merchant")
    baseline = seasonal_baseline(t).select("account_id", "business_unit", "avg_monthly")
    scores = seasonal_scores(t).select("account_id", *SCORES)
    joined = passed.join(baseline, "account_id", "left").join(scores, "account_id", "left")
    return offers.assign_tier(joined, P.SEASONAL.tiers, "avg_monthly")


def build_seasonal_segmented(t: Tables) -> DataFrame:
    """Tiered rows with the arm drawn per product before tier 4 is dropped."""
    return exp.split_arms(
        build_seasonal_tier(t), SEASONAL_KEYS, ["product"], P.SEASONAL_ARM_SHARE,
        P.SEASONAL_ARM_SALT, P.SEASONAL_ARM_LABEL, offers.partner_segment(P.PARTNER_SEGMENTS),
        tiebreak=SCORES)


def build_seasonal_capped(tiered: DataFrame) -> DataFrame:
    offered = offers.spend_target(tiered.where(F.col("tier") != P.SEASONAL_TIERS[-1].name),
                                  P.SEASONAL.tiers, "avg_monthly", P.SEASONAL.step)
    return offers.cap_target(offered, P.SEASONAL.cap, "credit_limit_rounded")


def _campaign_columns(product_col: str, campaigns: dict[str, P.CampaignMeta]) -> dict:
    for meta in campaigns.values():
        exp.validate_dates(meta)

    def of_product(field: str):
        return first_true([(F.col(product_col) == product, F.lit(getattr(meta, field)))
                           for product, meta in campaigns.items()])

    return {
        "campaign_id": of_product("campaign_id").cast("long"),
        "expiry_date": of_product("expiry").cast("date"),
        "campaign_start": of_product("start").cast("date"),
        "campaign_end": of_product("end").cast("date"),
    }


SEASONAL_AUDIENCE_COLUMNS = (
    "customer_id", "business_unit", "product", "product_variant", "segment", "tier", "target",
    "offer", "campaign_id", "expiry_date", "campaign_start", "campaign_end", "control_group",
    "offer_activated", "spend_qualified",
)


def build_seasonal_real(t: Tables) -> DataFrame:
    """Real audience rows: segment, tier, capped target, offer and holdout."""
    capped = build_seasonal_capped(build_seasonal_segmented(t))
    held = exp.stratified_holdout(capped, SEASONAL_KEYS, ["tier"], P.SEASONAL.holdout_fraction,
                                  P.SEASONAL.holdout_salt, tiebreak=SCORES)
    return (held.withColumns({
        "customer_id": F.col("account_id"),
        "target": F.col("capped_target"),
        **_campaign_columns("product", P.SEASONAL.campaigns),
        "offer_activated": F.lit(""),
        "spend_qualified": F.lit(""),
    }).select(*SEASONAL_AUDIENCE_COLUMNS))


def build_seasonal_seeds(real: DataFrame) -> DataFrame:
    return exp.spend_and_get_seeds(real, P.SEASONAL.seed_groups, ["customer_id", "business_unit"],
                                   P.SEASONAL.seed_salts)


SEED_ORDER = ("scenario", "product", "product_variant", "segment", "tier", "control_group")


def build_seasonal_audience(t: Tables) -> DataFrame:
    real = materialize(build_seasonal_real(t))
    seeds = exp.append_seeds(build_seasonal_seeds(real), SEED_ORDER)
    return real.unionByName(seeds.select(*SEASONAL_AUDIENCE_COLUMNS))


def account_base(spark: SparkSession, root: str) -> DataFrame:
    """Seasonal account base: profile of products A-C joined to card details."""
    t = Tables(spark, root)
    return elig.account_base(t.account_profile, t.card_accounts, P.SEASONAL.products)


def exclusion_flags(spark: SparkSession, root: str) -> DataFrame:
    """The six 0/1 exclusion flags for every account."""
    flagged = elig.exclusion_flags(Tables(spark, root).account_profile)
    return flagged.select("account_id", *elig.EXCLUSION_FLAGS)


def waterfall_reason(spark: SparkSession, root: str) -> DataFrame:
    """First seasonal exclusion rule per account, or 'passed'."""
    return seasonal_population(Tables(spark, root), with_card=False).select(
        "account_id", "product", "reason")


def eligible_base(spark: SparkSession, root: str) -> DataFrame:
    """Seasonal accounts that pass every rule."""
    passed = elig.eligible_base(seasonal_population(Tables(spark, root)), P.SEASONAL.rules)
    return passed.select("account_id", "product", "product_variant", "credit_limit_rounded",
                         "balance", "merchant")


def seasonal_waterfall_report(spark: SparkSession, root: str) -> DataFrame:
    """Accounts removed per seasonal rule, running totals and passed."""
    return elig.waterfall_report(seasonal_population(Tables(spark, root), with_card=False),
                                 P.SEASONAL.rules)


def audience_waterfall_by_product(spark: SparkSession, root: str) -> DataFrame:
    """Seasonal waterfall counts per card product, as the chart shows them."""
    pop = seasonal_population(Tables(spark, root), with_card=False)
    return elig.waterfall_report(pop, P.SEASONAL.rules, by=["product"])


def exclusion_flag_combinations(spark: SparkSession, root: str) -> DataFrame:
    """Accounts per combination of the six flags, seasonal population."""
    t = Tables(spark, root)
    pop = elig.exclusion_flags(t.account_profile.where(F.col("product").isin(list(P.SEASONAL.products))))
    return pop.groupBy(*elig.EXCLUSION_FLAGS).agg(F.count(F.lit(1)).alias("accounts"))


def partner_segment(spark: SparkSession, root: str) -> DataFrame:
    """Rule-based partner segment per seasonal account."""
    base = account_base(spark, root)
    return base.select("account_id", "product", "merchant",
                       offers.partner_segment(P.PARTNER_SEGMENTS).alias("partner_segment"))


def combine_scores(spark: SparkSession, root: str) -> DataFrame:
    """2022Nov scores of products A-C, exact repeats removed."""
    return seasonal_scores(Tables(spark, root))


def rank_by_scores(spark: SparkSession, root: str) -> DataFrame:
    """Seasonal score rows ranked by the four scores, descending, NULLs last."""
    scores = seasonal_scores(Tables(spark, root)).select("account_id", "product", *SCORES)
    return offers.rank_by_scores(scores, SCORES)


def seasonal_spend_baseline(spark: SparkSession, root: str) -> DataFrame:
    """Average monthly scheme spend per account and business unit."""
    return seasonal_baseline(Tables(spark, root))


def seasonal_tier(spark: SparkSession, root: str) -> DataFrame:
    """Seasonal tier per eligible row from baseline or scores."""
    return build_seasonal_tier(Tables(spark, root)).select(
        "account_id", "business_unit", "avg_monthly", *SCORES, "tier")


def split_arms(spark: SparkSession, root: str) -> DataFrame:
    """Half of each product to the scheme arm, the rest to partner segments."""
    return build_seasonal_segmented(Tables(spark, root)).select(
        "account_id", "business_unit", "product", "tier", "segment")


def spend_target(spark: SparkSession, root: str) -> DataFrame:
    """Target and offer per seasonal row in tiers 1-3."""
    tiered = build_seasonal_tier(Tables(spark, root))
    offered = offers.spend_target(tiered.where(F.col("tier") != P.SEASONAL_TIERS[-1].name),
                                  P.SEASONAL.tiers, "avg_monthly", P.SEASONAL.step)
    return offered.select("account_id", "business_unit", "tier", "raw_target", "target", "offer")


def cap_target(spark: SparkSession, root: str) -> DataFrame:
    """Targets flagged over the limit or the cap, then capped at 6000."""
    capped = build_seasonal_capped(build_seasonal_tier(Tables(spark, root)))
    return capped.select("account_id", "business_unit", "target", "credit_limit_rounded",
                         "cap_flag", "capped_target")


def seasonal_target_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per seasonal tier: rows, and the null count, minimum and maximum of the
    raw and the capped target, the range checks run before the offer is sent."""
    capped = build_seasonal_capped(build_seasonal_tier(Tables(spark, root)))
    return capped.groupBy("tier").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("raw_target").isNull()).alias("raw_nulls"),
        F.min("raw_target").alias("raw_min"), F.max("raw_target").alias("raw_max"),
        F.count_if(F.col("capped_target").isNull()).alias("capped_nulls"),
        F.min("capped_target").alias("capped_min"), F.max("capped_target").alias("capped_max"))


def target_band(spark: SparkSession, root: str) -> DataFrame:
    """Reporting band of each capped seasonal target."""
    capped = build_seasonal_capped(build_seasonal_tier(Tables(spark, root)))
    return capped.select("account_id", "business_unit", "capped_target",
                         offers.band("capped_target", P.TARGET_BANDS).alias("band"))


def stratified_holdout(spark: SparkSession, root: str) -> DataFrame:
    """Exact 10% holdout per tier over the capped seasonal rows."""
    capped = build_seasonal_capped(build_seasonal_tier(Tables(spark, root)))
    held = exp.stratified_holdout(capped, SEASONAL_KEYS, ["tier"], P.SEASONAL.holdout_fraction,
                                  P.SEASONAL.holdout_salt, tiebreak=SCORES)
    return held.select("account_id", "business_unit", "tier", "control_group")


def seasonal_audience_rows(spark: SparkSession, root: str) -> DataFrame:
    """The seasonal audience as built (real rows and seeds), not yet published."""
    return build_seasonal_audience(Tables(spark, root))


def seed_rows(spark: SparkSession, root: str) -> DataFrame:
    """Seasonal test seeds per group and scenario with forced flags."""
    seeds = build_seasonal_seeds(materialize(build_seasonal_real(Tables(spark, root))))
    return seeds.select("scenario", "source_id", "product", "product_variant", "segment", "tier",
                        "control_group", "target", "offer_activated", "spend_qualified")


def append_seeds(spark: SparkSession, root: str) -> DataFrame:
    """Seasonal seeds re-keyed as TEST_<product>_SEED_<n>."""
    seeds = exp.append_seeds(build_seasonal_seeds(materialize(build_seasonal_real(Tables(spark, root)))),
                             SEED_ORDER)
    return seeds.select("customer_id", "scenario", "product", "product_variant", "segment", "tier",
                        "control_group", "offer_activated", "spend_qualified")


# ------------------------------------------------------------------ travel

def travel_population(t: Tables) -> DataFrame:
    base = elig.account_base(t.account_profile, None, P.TRAVEL.products)
    return elig.waterfall_reason(elig.exclusion_flags(base), P.TRAVEL.rules)


def travel_spend(t: Tables) -> DataFrame:
    purchases = spend.scheme_purchases(t.card_txns, P.TRAVEL_SPEND_WINDOW, P.TRAVEL_SPEND_UNITS)
    return spend.period_average_spend(purchases, P.TRAVEL_QUARTERS)


def build_travel_tier(t: Tables) -> DataFrame:
    passed = elig.eligible_base(travel_population(t), P.TRAVEL.rules).select(
        "account_id", "product", "product_variant", "credit_limit_rounded")
    period = travel_spend(t).select("account_id", "quarter_mean")
    scores = spend.combine_scores(t.model_scores, P.TRAVEL.score_month,
                                  P.TRAVEL.score_products).select("account_id", *SCORES)
    joined = passed.join(period, "account_id", "left").join(scores, "account_id", "left")
    return offers.assign_tier(joined, P.TRAVEL.tiers, "quarter_mean")


TRAVEL_AUDIENCE_COLUMNS = (
    "customer_id", "product", "product_variant", "segment", "tier", "target", "offer",
    "campaign_id", "expiry_date", "campaign_start", "campaign_end", "control_group",
    "offer_activated", "spend_qualified",
)


def build_travel_real(t: Tables) -> DataFrame:
    tiered = build_travel_tier(t).where(F.col("tier").isNotNull())
    offered = offers.spend_target(tiered, P.TRAVEL.tiers, "quarter_mean", P.TRAVEL.step)
    capped = offers.cap_target(offered, P.TRAVEL.cap, "credit_limit_rounded")
    held = exp.stratified_holdout(capped, ["account_id"], ["tier"], P.TRAVEL.holdout_fraction,
                                  P.TRAVEL.holdout_salt, tiebreak=SCORES)
    return held.withColumns({
        "customer_id": F.col("account_id"),
        "segment": F.lit(P.TRAVEL_SEGMENT),
        "target": F.col("capped_target"),
        **_campaign_columns("product", P.TRAVEL.campaigns),
        "offer_activated": F.lit(""),
        "spend_qualified": F.lit(""),
    }).select(*TRAVEL_AUDIENCE_COLUMNS)


def build_travel_seeds(real: DataFrame) -> DataFrame:
    seeds = exp.spend_and_get_seeds(real, P.TRAVEL.seed_groups, ["customer_id"], P.TRAVEL.seed_salts)
    return exp.append_seeds(seeds, ("scenario", "tier", "control_group"))


def build_travel_audience(t: Tables) -> DataFrame:
    real = materialize(build_travel_real(t))
    return real.unionByName(build_travel_seeds(real).select(*TRAVEL_AUDIENCE_COLUMNS))


def travel_waterfall_report(spark: SparkSession, root: str) -> DataFrame:
    """Accounts removed per travel rule, running totals and passed."""
    return elig.waterfall_report(travel_population(Tables(spark, root)), P.TRAVEL.rules)


def travel_period_spend(spark: SparkSession, root: str) -> DataFrame:
    """Quarterly and yearly average monthly international spend per account."""
    return travel_spend(Tables(spark, root))


def travel_tier(spark: SparkSession, root: str) -> DataFrame:
    """Travel tier from the quarterly mean or the scores; some rows get none."""
    return build_travel_tier(Tables(spark, root)).select("account_id", "quarter_mean", *SCORES, "tier")


def travel_audience_rows(spark: SparkSession, root: str) -> DataFrame:
    """The travel audience as built (real rows and seeds), not yet published."""
    return build_travel_audience(Tables(spark, root))


def travel_seed_rows(spark: SparkSession, root: str) -> DataFrame:
    """Travel test seeds per tier in the four scenarios, re-keyed."""
    seeds = build_travel_seeds(materialize(build_travel_real(Tables(spark, root))))
    return seeds.select("customer_id", "scenario", "source_id", "tier", "control_group", "target",
                        "offer_activated", "spend_qualified")


def enrich_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Transactions of the travel window with month, age, defaults and flags."""
    enriched = spend.enrich_transactions(Tables(spark, root).card_txns, P.TRAVEL_SPEND_WINDOW,
                                         P.TRAVEL_QUARTERS)
    return enriched.drop("business_unit")


def monthly_spend_summary(spark: SparkSession, root: str) -> DataFrame:
    """Positive scheme spend per account, month, region and online flag.

    Copies of a transaction are equal, so it is filtered before they are removed.
    """
    counted = ((F.col("txn_type") == "SCH") & (F.col("amount") > 0)
               & F.col("business_unit").isin(list(P.TRAVEL_SPEND_UNITS)))
    enriched = spend.enrich_transactions(Tables(spark, root).card_txns.where(counted), P.TRAVEL_SPEND_WINDOW,
                                         P.TRAVEL_QUARTERS)
    return spend.monthly_spend_summary(enriched, P.TRAVEL_SPEND_UNITS)


# -------------------------------------------------------------------- rate

def rate_population(t: Tables) -> DataFrame:
    prof = t.account_profile.where((F.col("digital_optin") == "I") & (F.col("email_optin") == "I"))
    base = elig.account_base(prof, None, P.RATE.products)
    with_txn = elig.transactor_flag(base, t.card_txns, P.RATE.transactor_window,
                                    P.RATE.transactor_types, P.RATE.transactor_units)
    return elig.waterfall_reason(elig.exclusion_flags(with_txn), P.RATE.rules)


def build_rate_suppressed(t: Tables) -> DataFrame:
    passed = elig.eligible_base(rate_population(t), P.RATE.rules).select("account_id", "product")
    graded = passed.join(t.risk_grades.select("account_id", "grade"), "account_id", "left")
    return elig.suppress(graded, "grade", P.RATE.suppressed_grades)


def build_rate_arms(t: Tables) -> DataFrame:
    return exp.nested_split(build_rate_suppressed(t), ["account_id"], [], P.RATE.arms,
                            P.RATE.arm_share, P.RATE.arm_salt, P.RATE.second_share,
                            P.RATE.second_salt)


RATE_AUDIENCE_COLUMNS = (
    "customer_id", "product", "product_variant", "arm", "tier", "target", "offer", "campaign_id",
    "channel", "expiry_date", "campaign_start", "campaign_end", "control_group", "offer_activated",
)


def build_rate_stamped(arms: DataFrame, meta: P.CampaignMeta) -> DataFrame:
    rows = arms.select(
        F.col("account_id").alias("customer_id"), F.lit("D").alias("product"),
        F.lit(None).cast("string").alias("product_variant"), "arm",
        F.col("grade").alias("tier"), F.lit(None).cast(MONEY).alias("target"),
        F.lit(None).cast("int").alias("offer"))
    return exp.stamp_campaign(rows, meta, with_channel=True)


def build_rate_real(t: Tables, meta: P.CampaignMeta | None = None) -> DataFrame:
    meta = meta or P.RATE.campaign
    exp.validate_dates(meta)
    stamped = build_rate_stamped(build_rate_arms(t), meta)
    held = exp.stratified_holdout(stamped, ["customer_id"], ["arm"], P.RATE.holdout_fraction,
                                  P.RATE.holdout_salt)
    return held.select(*RATE_AUDIENCE_COLUMNS)


def build_rate_seeds(real: DataFrame) -> DataFrame:
    return exp.rate_seeds(real, ["arm"], ["customer_id"], P.RATE.seed_salt)


def build_rate_audience(t: Tables, meta: P.CampaignMeta | None = None) -> DataFrame:
    real = materialize(build_rate_real(t, meta))
    seeds = exp.append_seeds(build_rate_seeds(real), ("scenario", "arm", "control_group"))
    return real.unionByName(seeds.select(*RATE_AUDIENCE_COLUMNS))


def rate_waterfall_report(spark: SparkSession, root: str) -> DataFrame:
    """Accounts removed per rate rule, non-transactors included, before risk."""
    return elig.waterfall_report(rate_population(Tables(spark, root)), P.RATE.rules)


def transactor_flag(spark: SparkSession, root: str) -> DataFrame:
    """Product-D accounts without a 2023 scheme purchase in unit 330."""
    t = Tables(spark, root)
    accounts = t.account_profile.where(F.col("product") == "D").select("account_id")
    return elig.transactor_flag(accounts, t.card_txns, P.RATE.transactor_window,
                                P.RATE.transactor_types, P.RATE.transactor_units)


def risk_suppression(spark: SparkSession, root: str) -> DataFrame:
    """Rate-passed accounts without the two worst grades or a missing grade."""
    return build_rate_suppressed(Tables(spark, root)).select("account_id", "grade")


def nested_split(spark: SparkSession, root: str) -> DataFrame:
    """Low-rate arm and two interest-free arms from two independent draws."""
    return build_rate_arms(Tables(spark, root)).select("account_id", "grade", "arm")


def stamp_campaign(spark: SparkSession, root: str) -> DataFrame:
    """Rate rows stamped with campaign id, dates, channel and blank flags."""
    stamped = build_rate_stamped(build_rate_arms(Tables(spark, root)), P.RATE.campaign)
    return stamped.select("customer_id", "product", "product_variant", "arm", "tier", "target",
                          "offer", "campaign_id", "channel", "expiry_date", "campaign_start",
                          "campaign_end", "offer_activated")


def rate_audience_rows(spark: SparkSession, root: str) -> DataFrame:
    """The rate audience as built (real rows and seeds), not yet published."""
    return build_rate_audience(Tables(spark, root))


def rate_seed_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rate seeds per arm and control flag in two scenarios."""
    seeds = build_rate_seeds(materialize(build_rate_real(Tables(spark, root))))
    return seeds.select("scenario", "source_id", "arm", "control_group", "offer_activated")
