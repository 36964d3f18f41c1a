"""Audits and design checks over the inputs and the built audiences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachwise import presets as P
from reachwise.operators import audit
from reachwise.operators import eligibility as elig
from reachwise.operators import offers
from reachwise.plans import audiences as A
from reachwise.session import materialize
from reachwise.sources.tables import Tables


def frequency(spark: SparkSession, root: str) -> DataFrame:
    """Account mix by product and variant with shares within each product."""
    return audit.frequency(Tables(spark, root).account_profile, ["product", "product_variant"],
                           ["product"])


def crosstab(spark: SparkSession, root: str) -> DataFrame:
    """Accounts by product and marketable flag, every level pair shown."""
    return audit.crosstab(Tables(spark, root).account_profile, "product", "marketable")


def duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    """Transaction rows whose id repeats, with the repeat count."""
    txns = Tables(spark, root).card_txns.select("txn_id", "account_id", "txn_date", "amount")
    return audit.duplicate_rows(txns, ["txn_id"])


def profile(spark: SparkSession, root: str) -> DataFrame:
    """Row, null, minimum and maximum of chosen transaction columns."""
    return audit.profile(Tables(spark, root).card_txns,
                         ["amount", "txn_date", "posted_at", "international"])


def consent_reach_of(t: Tables, audience: DataFrame) -> DataFrame:
    """Treatment rows of an audience by (spam, regulatory) opt-in; seeds match
    no account and fall in the NULL/NULL group."""
    treat = audience.where(F.col("control_group") == "N").select("customer_id")
    consent = t.account_profile.select(F.col("account_id").alias("customer_id"), "spam_optin",
                                       "regulatory_optin")
    joined = treat.join(consent, "customer_id", "left")
    return joined.groupBy("spam_optin", "regulatory_optin").agg(F.count(F.lit(1)).alias("rows"))


def consent_reach(spark: SparkSession, root: str) -> DataFrame:
    """Treatment rows of the travel audience by opt-in combination."""
    t = Tables(spark, root)
    return consent_reach_of(t, A.build_travel_audience(t))


def tier_control_crosstab(spark: SparkSession, root: str) -> DataFrame:
    """Real seasonal audience rows by tier and control flag, zeros shown."""
    real = A.build_seasonal_real(Tables(spark, root))
    return audit.crosstab(real, "tier", "control_group")


def target_band_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Real seasonal audience rows per product and target band, with shares."""
    real = A.build_seasonal_real(Tables(spark, root))
    banded = real.withColumn("band", offers.band("target", P.TARGET_BANDS))
    return audit.frequency(banded, ["product", "band"], ["product"])


def rate_arm_balance(spark: SparkSession, root: str) -> DataFrame:
    """Real rate audience rows per arm and control flag, six cells."""
    real = A.build_rate_real(Tables(spark, root))
    return audit.fixed_crosstab(real, "arm", P.RATE.arms, "control_group", ("N", "Y"))


#: Control flag, activated and qualified flags of each seed, and the rows with that control
#: flag that its group needs.
SPEND_AND_GET_SEEDS = (("N", "Y", "N", 1), ("Y", "N", "N", 1), ("N", "Y", "Y", 2), ("N", "N", "Y", 1),
                       ("N", "N", "N", 1))
RATE_SEEDS = (("N", "Y", None, 1), ("N", "N", None, 1), ("Y", "N", None, 1), ("Y", "N", None, 1))


def seasonal_checks_of(t: Tables, audience: DataFrame) -> DataFrame:
    """Checks of a built (or stored) seasonal audience."""
    wf = elig.waterfall_report(A.seasonal_population(t, with_card=False), P.SEASONAL.rules)
    return audit.audience_checks(
        audience, wf, keys=["customer_id", "business_unit"],
        stratum="tier", fraction=P.SEASONAL.holdout_fraction,
        required=["segment", "tier", "target", "offer"], seed_groups=P.SEASONAL.seed_groups,
        expected_seeds=SPEND_AND_GET_SEEDS, step=P.SEASONAL.step, cap=P.SEASONAL.cap)


def travel_checks_of(t: Tables, audience: DataFrame) -> DataFrame:
    """Checks of a built (or stored) travel audience."""
    wf = elig.waterfall_report(A.travel_population(t), P.TRAVEL.rules)
    return audit.audience_checks(
        audience, wf, keys=["customer_id"], stratum="tier",
        fraction=P.TRAVEL.holdout_fraction, required=["segment", "tier", "target", "offer"],
        seed_groups=P.TRAVEL.seed_groups, expected_seeds=SPEND_AND_GET_SEEDS,
        step=P.TRAVEL.step, cap=P.TRAVEL.cap)


def rate_checks_of(t: Tables, audience: DataFrame) -> DataFrame:
    """Checks of a built (or stored) rate audience; the rate offer has no
    spend target, so there is no target-range check."""
    wf = elig.waterfall_report(A.rate_population(t), P.RATE.rules)
    return audit.audience_checks(
        audience, wf, keys=["customer_id"], stratum="arm",
        fraction=P.RATE.holdout_fraction, required=["arm", "tier"], seed_groups=["arm"],
        expected_seeds=RATE_SEEDS, target=None)


def audience_checks(spark: SparkSession, root: str) -> DataFrame:
    """The manual checks of the seasonal audience: duplicate (id, unit) keys,
    waterfall sum, unassigned rows, target range, exact 10% control per tier
    and seed coverage. All pass on a correctly built audience."""
    t = Tables(spark, root)
    return seasonal_checks_of(t, materialize(A.build_seasonal_audience(t)))


def travel_audience_checks(spark: SparkSession, root: str) -> DataFrame:
    """The same checks for the travel audience: one row per customer, exact
    40% control per tier, seeds per tier in the four scenarios."""
    t = Tables(spark, root)
    return travel_checks_of(t, materialize(A.build_travel_audience(t)))


def rate_audience_checks(spark: SparkSession, root: str) -> DataFrame:
    """The checks for the rate audience: one row per customer, arm and grade
    assigned, exact 10% control per arm, both seed scenarios present."""
    t = Tables(spark, root)
    return rate_checks_of(t, materialize(A.build_rate_audience(t)))


def tier_band_offer_crosstab(spark: SparkSession, root: str) -> DataFrame:
    """Seasonal rows by tier, target band and offer, zeros shown, before the holdout is drawn."""
    capped = A.build_seasonal_capped(A.build_seasonal_tier(Tables(spark, root)))
    banded = capped.withColumn("band", offers.band("capped_target", P.TARGET_BANDS))
    return audit.crosstab(banded, "tier", "band", "offer")


TXN_TYPES = ("SCH", "RF", "PAYMENT", "CASH", "INTEREST", "FEE")


def source_tests(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the source tables that break the keys, references and values the jobs rely on.

    Each test is one aggregate. References are tested on counts per key, so a
    key with very many rows is one row of its join.
    """
    t = Tables(spark, root)
    cards, profile, txns = t.card_accounts, t.account_profile, t.card_txns

    def failing(df: DataFrame, condition) -> DataFrame:
        return df.agg(F.count_if(condition).alias("failing"))

    def unmatched(df: DataFrame, keys: list[str], other: DataFrame) -> DataFrame:
        counts = df.groupBy(*keys).agg(F.count("*").alias("n"))
        return counts.join(other.select(*keys).distinct(), keys, "left_anti").agg(F.sum("n").alias("failing"))

    names = t.campaign_launches.groupBy("campaign_id").agg(
        F.count("*").alias("n"), F.count_distinct("campaign_name").alias("names"))
    cases = t.service_cases.select(F.right("account_ref", F.lit(16)).alias("account_id"))
    wallets = t.wallet_enrolments.select("account_id", "enrolled_at").join(
        cards.select("account_id", "opened_at"), "account_id")
    tests = {
        "txn_repeated": txns.agg((F.count("*") - F.count_distinct("txn_id")).alias("failing")),
        "txn_type": failing(txns, ~F.col("txn_type").isin(*TXN_TYPES)),
        "txn_account": unmatched(txns, ["account_id"], cards),
        "profile_card": unmatched(profile, ["account_id"], cards),
        "score_product": unmatched(t.model_scores, ["account_id", "product"], profile),
        "event_campaign": unmatched(t.message_events, ["campaign_id"], t.campaign_launches),
        "campaign_name": names.agg(F.sum(F.when(F.col("names") > 1, F.col("n"))).alias("failing")),
        "case_account": unmatched(cases, ["account_id"], profile),
        "activation_date": failing(cards, (F.col("card_activated") == 1) & F.col("activated_at").isNull()),
        "wallet_date": failing(wallets, F.to_date("enrolled_at") < F.to_date("opened_at")),
    }
    rows = [df.select(F.lit(name).alias("test"), F.coalesce("failing", F.lit(0)).cast("long").alias("failing"))
            for name, df in tests.items()]
    result = rows[0]
    for row in rows[1:]:
        result = result.unionByName(row)
    return result.withColumn("passed", F.col("failing") == 0)
