"""Daily onboarding models: cohort, checklist status, milestones and funnel.

The status and milestone models are rebuilt every day for an ``as_of`` date.
The milestone report reads the status result (a DataFrame argument), so the
two are one plan when built together.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachwise import presets as P
from reachwise.functions.columns import yes_no
from reachwise.operators import engagement as eng
from reachwise.operators import experiments as exp
from reachwise.operators import onboarding as ob
from reachwise.session import materialize
from reachwise.sources.tables import Tables


class OnboardingInputs:
    """The cohort and its per-account features, each declared once."""

    def __init__(self, t: Tables, preset: P.OnboardingPreset = P.ONBOARDING, shared: bool = False):
        """``shared`` checkpoints the per-account transaction features once,
        for jobs that use them in several branches (status and milestones),
        so the transaction table is aggregated once rather than per branch."""
        self.t = t
        self.preset = preset
        self.cohort = ob.onboarding_cohort(t.card_accounts, preset)
        txn = ob.txn_activity(t.card_txns, preset)
        self.txn = materialize(txn) if shared else txn
        self.wallet = ob.wallet_activity(t.wallet_enrolments, preset)

    def flags(self) -> DataFrame:
        return ob.activity_flags(self.cohort, self.txn, self.wallet)

    def milestones(self) -> DataFrame:
        return ob.first_milestones(self.cohort, self.txn, self.wallet,
                                   ob.first_link(self.t.app_link_events),
                                   ob.first_statement_pref(self.t.service_cases))

    def totals(self) -> DataFrame:
        return self.cohort.select("account_id").join(
            ob.txn_totals(self.t.card_txns), "account_id", "left")


STATUS_COLUMNS = (
    "account_id", "master_id", "value_id", "open_date", "product", "product_variant",
    "application_channel", "originating_merchant", "app_linked", "open_to_buy", "card_activated",
    "direct_debit", "amount_due", "days_on_book", "wallet", "statement_pref", "marketable",
    "serviceable", "cem_optout", "card_used", "scheme_purchase", "statement_paid", "tasks_done",
    "control_group",
)


def build_status(inp: OnboardingInputs) -> DataFrame:
    """Checklist per cohort account with consent flags and a stable control group."""
    return _with_consent(inp.flags(), inp.t, inp.preset).select(*STATUS_COLUMNS, "in_programme")


def _with_consent(flags: DataFrame, t: Tables, preset: P.OnboardingPreset) -> DataFrame:
    consent = t.account_profile.select(
        "account_id", "statement_pref", "cem_optout",
        F.when(F.col("onboarding_marketable") == "Y", "Y").otherwise("N").alias("marketable"),
        F.when(F.col("serviceable") == "Y", "Y").otherwise("N").alias("serviceable"))
    joined = ob.normalize_merchant(flags, preset).join(consent, "account_id", "left")
    return joined.withColumns({
        "marketable": F.coalesce(F.col("marketable"), F.lit("N")),
        "serviceable": F.coalesce(F.col("serviceable"), F.lit("N")),
        "tasks_done": ob.task_score(),
        "control_group": exp.hash_holdout("account_id", preset.holdout_percent),
    })


def build_status_history(t: Tables, run_dates: Sequence[dt.date],
                         preset: P.OnboardingPreset = P.ONBOARDING) -> DataFrame:
    """The checklist as it stood on each run date, one row per date and account.

    A flag holds from the day its first event was known, so every table is read
    once however many dates are asked for. Columns without a history have
    their present values.
    """
    days = F.explode(F.array(*[F.lit(d) for d in sorted(set(run_dates))]))
    run_date = F.col("run_date")
    activated = (F.col("card_activated") == "Y") & (
        F.col("activation_date").isNull() | (F.col("activation_date") <= run_date))
    cohort = (ob.onboarding_cohort(t.card_accounts, preset).withColumn("run_date", days)
              .where(F.col("open_date") <= run_date)
              .withColumns({"days_on_book": F.datediff(run_date, F.col("open_date")),
                            "card_activated": yes_no(activated)}))
    known = ob.flags_known_from(t.card_txns, t.wallet_enrolments, preset)
    flags = cohort.join(known, "account_id", "left").withColumns(
        {name: yes_no(F.col(f"{name}_from") <= run_date) for name in ob.DATED_FLAGS})
    return _with_consent(flags, t, preset).select("run_date", *STATUS_COLUMNS)


MILESTONE_COLUMNS = (
    "account_id", "open_date", "days_on_book", "in_programme", "product", "product_variant",
    "originating_merchant", "application_channel", "tasks_done", "journey_group",
    *[c for m in ob.MILESTONES for c in (f"{m}_date", f"days_to_{m}")],
    "sch_amount", "sch_count", "rf_amount", "rf_count",
)


def build_milestones(status: DataFrame, inp: OnboardingInputs) -> DataFrame:
    """Milestone report from the status rows, first milestones and totals."""
    base = status.select(
        "account_id", "open_date", "days_on_book", "in_programme", "product", "product_variant",
        "originating_merchant", "application_channel", "tasks_done",
        F.when(F.col("control_group") == "Y", "Control").otherwise("Treatment").alias("journey_group"))
    ms = inp.milestones().drop("open_date")
    return (base.join(ms, "account_id", "left").join(inp.totals(), "account_id", "left")
            .select(*MILESTONE_COLUMNS))


def onboarding_cohort(spark: SparkSession, root: str) -> DataFrame:
    """Newly opened accounts with days on book and cleaned flags."""
    c = OnboardingInputs(Tables(spark, root)).cohort
    return c.select("account_id", "master_id", "value_id", "open_date", "product",
                    "product_variant", "days_on_book", "in_programme", "card_activated",
                    "direct_debit", "amount_due", "app_linked", "open_to_buy")


def normalize_merchant(spark: SparkSession, root: str) -> DataFrame:
    """Cohort merchants without country markers and the kept channel."""
    c = OnboardingInputs(Tables(spark, root)).cohort
    return ob.normalize_merchant(c, P.ONBOARDING).select(
        "account_id", "merchant", "originating_merchant", "application_channel")


def activity_flags(spark: SparkSession, root: str) -> DataFrame:
    """Wallet, card-use, scheme-purchase and statement-paid flags per cohort account."""
    return OnboardingInputs(Tables(spark, root)).flags().select(
        "account_id", "wallet", "card_used", "scheme_purchase", "statement_paid")


def task_score(spark: SparkSession, root: str) -> DataFrame:
    """Number of onboarding tasks done per cohort account."""
    return OnboardingInputs(Tables(spark, root)).flags().select(
        "account_id", ob.task_score().alias("tasks_done"))


def hash_holdout(spark: SparkSession, root: str) -> DataFrame:
    """Stable hash-bucket control group per cohort account."""
    c = OnboardingInputs(Tables(spark, root)).cohort
    return c.select("account_id",
                    exp.hash_holdout("account_id", P.ONBOARDING.holdout_percent).alias("control_group"))


def first_milestones(spark: SparkSession, root: str) -> DataFrame:
    """First date of, and days to, seven milestones per cohort account."""
    return OnboardingInputs(Tables(spark, root)).milestones()


def activity_totals(spark: SparkSession, root: str) -> DataFrame:
    """Scheme and RF totals and counts per cohort account."""
    return OnboardingInputs(Tables(spark, root)).totals()


def onboarding_status_rows(spark: SparkSession, root: str,
                           preset: P.OnboardingPreset = P.ONBOARDING) -> DataFrame:
    """The status table as built for the preset's date, not yet published."""
    return build_status(OnboardingInputs(Tables(spark, root), preset)).drop("in_programme")


def onboarding_milestones_rows(spark: SparkSession, root: str,
                               preset: P.OnboardingPreset = P.ONBOARDING,
                               status: DataFrame | None = None) -> DataFrame:
    """The milestone report from the status rows (built if not given), not yet published."""
    inp = OnboardingInputs(Tables(spark, root), preset, shared=status is None)
    if status is None:
        return build_milestones(build_status(inp), inp)
    in_programme = yes_no(F.col("days_on_book") <= preset.programme_days)
    return build_milestones(status.withColumn("in_programme", in_programme), inp)


def onboarding_funnel_rows(spark: SparkSession, root: str) -> DataFrame:
    """First date per customer, campaign and stage of the onboarding journey."""
    t = Tables(spark, root)
    return eng.first_touch_funnel(t.message_events, t.campaign_launches, P.FUNNEL)


def funnel_stage_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct customers per funnel campaign and stage, with date range."""
    funnel = onboarding_funnel_rows(spark, root)
    return funnel.groupBy("campaign_id", "stage").agg(
        F.count_distinct("customer_id").alias("customers"),
        F.min("first_date").alias("earliest"), F.max("first_date").alias("latest"))


MILESTONE_WINDOWS = (7, 30, 60)


def onboarding_milestone_rates(spark: SparkSession, root: str) -> DataFrame:
    """Share of cohort accounts reaching each milestone within 7, 30 and 60
    days of opening, per journey group (treatment or control).

    A milestone dated before opening counts as reached; one never reached
    counts in the denominator only. The seven milestones become rows with one
    ``inline`` and are counted in one aggregate.
    """
    ms = onboarding_milestones_rows(spark, root)
    pairs = F.array(*[F.struct(F.lit(m).alias("milestone"), F.col(f"days_to_{m}").alias("_days"))
                      for m in ob.MILESTONES])
    long = ms.select("journey_group", F.inline(pairs))
    aggs = [F.count(F.lit(1)).alias("accounts")]
    for n in MILESTONE_WINDOWS:
        aggs.append(F.count_if(F.col("_days") <= n).alias(f"within_{n}"))
    counted = long.groupBy("journey_group", "milestone").agg(*aggs)
    return counted.select(
        "journey_group", "milestone", "accounts",
        *[F.col(f"within_{n}") for n in MILESTONE_WINDOWS],
        *[(F.col(f"within_{n}") / F.col("accounts")).cast("double").alias(f"share_{n}")
          for n in MILESTONE_WINDOWS])


WEEKLY_TASKS = (("activation", "activated"), ("app_link", "app_linked"), ("sch", "purchased"),
                ("repay", "repaid"))


def onboarding_weekly_cohorts(spark: SparkSession, root: str, within_days: int = 30) -> DataFrame:
    """Accounts opened per week (Monday start) and journey group, with the
    number and share that reached activation, app link, first scheme purchase
    and first repayment within ``within_days`` of opening: the journey's
    progress over time, one aggregate over the milestone rows."""
    ms = onboarding_milestones_rows(spark, root).withColumn(
        "open_week", F.to_date(F.date_trunc("week", F.col("open_date"))))
    aggs = [F.count(F.lit(1)).alias("accounts")]
    for milestone, label in WEEKLY_TASKS:
        aggs.append(F.count_if(F.col(f"days_to_{milestone}") <= within_days).alias(label))
    counted = ms.groupBy("open_week", "journey_group").agg(*aggs)
    return counted.select(
        "open_week", "journey_group", "accounts", *[label for _, label in WEEKLY_TASKS],
        *[(F.col(label) / F.col("accounts")).cast("double").alias(f"{label}_share")
          for _, label in WEEKLY_TASKS])
