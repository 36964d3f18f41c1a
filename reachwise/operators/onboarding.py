"""Onboarding: the new-account cohort, its tasks and its first milestones.

All transaction-based features come from one conditional aggregate over the
cohort's transactions (flags, first dates and totals together), so the
largest table is scanned and shuffled once however many features a report
asks for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reachwise.functions.columns import MONEY, isin_or_false, yes_no
from reachwise.operators.spend import distinct_transactions
from reachwise.presets import OnboardingPreset


def onboarding_cohort(card: DataFrame, preset: OnboardingPreset) -> DataFrame:
    """Card accounts of the products opened on or after the start date.

    days_on_book counts from the open date to ``as_of`` (a parameter, never the
    wall clock, so a re-run for the same day gives the same table).
    """
    open_date = F.to_date("opened_at")
    rows = card.where(F.col("product").isin(list(preset.products))
                      & (open_date >= F.lit(preset.start)))
    days = F.datediff(F.lit(preset.as_of), F.to_date("opened_at"))
    return rows.select(
        "account_id", "master_id", "value_id", open_date.alias("open_date"), "product",
        "product_variant", days.alias("days_on_book"),
        yes_no(days <= preset.programme_days).alias("in_programme"),
        yes_no(F.col("card_activated") == 1).alias("card_activated"),
        yes_no(F.col("direct_debit") == "Y").alias("direct_debit"),
        yes_no(F.col("balance") > 0).alias("amount_due"),
        "app_linked", "open_to_buy", "merchant", "application_channel",
        F.to_date("activated_at").alias("activation_date"),
    )


def strip_markers(c: Column, markers) -> Column:
    for m in markers:
        c = F.replace(c, F.lit(m), F.lit(""))
    return c


def normalize_merchant(cohort: DataFrame, preset: OnboardingPreset) -> DataFrame:
    """Strip country markers from the merchant; keep the application channel
    only for approved merchants, otherwise the fallback (NULL merchant too)."""
    merchant = strip_markers(F.col("merchant"), preset.markers)
    approved = isin_or_false(merchant, preset.approved_merchants)
    return cohort.withColumns({
        "originating_merchant": merchant,
        "application_channel": F.when(approved, F.col("application_channel"))
        .otherwise(F.lit(preset.channel_fallback)),
    })


def txn_activity(txns: DataFrame, preset: OnboardingPreset) -> DataFrame:
    """Per account: use flags and first dates of transactions.

    Redelivered copies change neither, so they stay. One aggregate per account
    runs with partial merging inside each task, so an account holding a large
    share of rows never gathers in one task. The cohort is applied afterwards
    by a left join of one row per account; a join of raw transactions to the
    cohort would put a hot account's rows in a single task.
    """
    t = F.col("txn_type")
    sch, rf, payment = t == "SCH", t == "RF", t == "PAYMENT"
    used = sorted({*preset.card_use_types, "SCH", "RF", "PAYMENT"})
    return txns.where(t.isin(used)).groupBy("account_id").agg(
        F.max(t.isin(list(preset.card_use_types))).alias("_card_used"),
        F.max(sch).alias("_sch"),
        F.max(payment).alias("_paid"),
        F.min(F.when(sch, F.col("txn_date"))).alias("sch_date"),
        F.min(F.when(rf, F.col("txn_date"))).alias("rf_date"),
        F.min(F.when(payment, F.col("txn_date"))).alias("repay_date"))


def txn_totals(txns: DataFrame, positive_only: bool = False) -> DataFrame:
    """Per account: net amount and number of scheme purchases and RF transactions.

    Only these two types are shuffled by ``txn_id`` to remove copies. Counts
    include refunds and reversals unless ``positive_only``.
    """
    t = F.col("txn_type")
    counted = F.col("amount") > 0 if positive_only else F.lit(True)
    aggs = []
    for name, kind in (("sch", t == "SCH"), ("rf", t == "RF")):
        number = F.count_if(kind & counted)
        aggs += [F.sum(F.when(kind, F.col("amount"))).cast(MONEY).alias(f"{name}_amount"),
                 F.when(number > 0, number).cast("long").alias(f"{name}_count")]
    return distinct_transactions(txns.where(t.isin("SCH", "RF"))).groupBy("account_id").agg(*aggs)


def wallet_activity(wallets: DataFrame, preset: OnboardingPreset, merge_feeds: bool = True) -> DataFrame:
    """Per account: any active listed wallet, and the earliest active one.

    Feeds are merged, so an account enrolled in both feeds has one row; with
    ``merge_feeds=False`` there is one row per account and feed, and joins
    fan out for accounts in both feeds.
    """
    active = wallets.where(F.col("active") == "Y")
    keys = ["account_id"] if merge_feeds else ["account_id", "feed"]
    return active.groupBy(*keys).agg(
        F.max(isin_or_false("wallet_type", preset.wallet_types)).alias("_wallet"),
        F.to_date(F.min("enrolled_at")).alias("wallet_date"),
    )


def activity_flags(cohort: DataFrame, txn_act: DataFrame, wallet_act: DataFrame) -> DataFrame:
    """Y/N flags: listed wallet, card used, scheme purchase, statement paid."""
    joined = (cohort.join(wallet_act.select("account_id", "_wallet"), "account_id", "left")
              .join(txn_act.select("account_id", "_card_used", "_sch", "_paid"), "account_id", "left"))
    return joined.withColumns({
        "wallet": yes_no(F.col("_wallet")),
        "card_used": yes_no(F.col("_card_used")),
        "scheme_purchase": yes_no(F.col("_sch")),
        "statement_paid": yes_no(F.col("_paid")),
    }).drop("_wallet", "_card_used", "_sch", "_paid")


DATED_FLAGS = ("wallet", "card_used", "scheme_purchase", "statement_paid")


def flags_known_from(txns: DataFrame, wallets: DataFrame, preset: OnboardingPreset) -> DataFrame:
    """Per account: the first day on which each activity flag was known (``<flag>_from``).

    Transactions are known from their posting, wallets from their enrolment; a
    wallet without a date counts from the start of the programme.
    """
    t, posted = F.col("txn_type"), F.to_date("posted_at")
    kinds = {"card_used": preset.card_use_types, "scheme_purchase": ("SCH",), "statement_paid": ("PAYMENT",)}
    used = sorted({k for types in kinds.values() for k in types})
    first_posted = txns.where(t.isin(used)).groupBy("account_id").agg(
        *[F.min(F.when(t.isin(list(types)), posted)).alias(f"{name}_from") for name, types in kinds.items()])
    listed = wallets.where((F.col("active") == "Y") & F.col("wallet_type").isin(list(preset.wallet_types)))
    enrolled = listed.groupBy("account_id").agg(
        F.min(F.coalesce(F.to_date("enrolled_at"), F.lit(preset.start))).alias("wallet_from"))
    return first_posted.join(enrolled, "account_id", "full")


def _one_if(cond: Column) -> Column:
    return F.when(cond, 1).otherwise(0)


def task_score() -> Column:
    """0-4: app linked + card activated + card used + statement paid."""
    return (_one_if(F.col("app_linked") == "Y") + _one_if(F.col("card_activated") == "Y")
            + _one_if(F.col("card_used") == "Y")
            + _one_if(F.col("statement_paid") == "Y")).cast("int")


def first_link(links: DataFrame) -> DataFrame:
    """Earliest app-link date per account."""
    rows = links.where(F.col("link_type") == "LINKED")
    return rows.groupBy("account_id").agg(F.to_date(F.min("event_at")).alias("app_link_date"))


def first_statement_pref(cases: DataFrame, code: str = "SCPR", merge_feeds: bool = True) -> DataFrame:
    """Earliest case of the code per account, matched on the last 16
    characters of the case's account reference; feeds merged unless
    ``merge_feeds=False`` (one row per account and feed)."""
    rows = (cases.where(F.col("action_code") == code)
            .select(F.right(F.col("account_ref"), F.lit(16)).alias("account_id"), "feed",
                    "created_at"))
    keys = ["account_id"] if merge_feeds else ["account_id", "feed"]
    return (rows.groupBy(*keys).agg(F.to_date(F.min("created_at")).alias("stmt_pref_date"))
            .drop("feed"))


MILESTONES = ("wallet", "app_link", "activation", "sch", "rf", "repay", "stmt_pref")


def first_milestones(cohort: DataFrame, txn_act: DataFrame, wallet_act: DataFrame,
                     links: DataFrame, stmt: DataFrame) -> DataFrame:
    """First date and days from opening for seven milestones; negatives stay."""
    joined = (cohort.select("account_id", "open_date", "activation_date")
              .join(wallet_act.select("account_id", "wallet_date"), "account_id", "left")
              .join(links, "account_id", "left")
              .join(txn_act.select("account_id", "sch_date", "rf_date", "repay_date"),
                    "account_id", "left")
              .join(stmt, "account_id", "left"))
    cols = ["account_id", "open_date"]
    for m in MILESTONES:
        cols += [F.col(f"{m}_date"),
                 F.datediff(F.col(f"{m}_date"), F.col("open_date")).alias(f"days_to_{m}")]
    return joined.select(*cols)
