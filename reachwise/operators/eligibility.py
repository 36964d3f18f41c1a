"""Eligibility: the account base, exclusion flags and the waterfall.

Every audience starts from the same account base and removes accounts rule by
rule. The flags follow SQL three-valued logic: a rule whose condition is
unknown (NULL) does not exclude.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reachwise.functions.columns import dec, first_true, flag
from reachwise.operators.spend import in_window

PASSED = "passed"

BASE_PROFILE_COLUMNS = (
    "account_id", "product", "product_variant", "active_flag", "first_name", "email",
    "credit_limit", "balance", "marketable", "digital_optin", "regulatory_optin", "spam_optin",
)
BASE_CARD_COLUMNS = ("status", "months_on_book", "merchant", "open_to_buy")


def account_base(profile: DataFrame, card: DataFrame | None, products: Sequence[str]) -> DataFrame:
    """Profile rows of the chosen products, left-joined to their card row.

    Adds ``credit_limit_rounded`` (whole number, half away from zero). Card
    columns are NULL for an account without a card row, or for every row when
    no card table is given. One row per profile row, since card_accounts holds
    one row per account.
    """
    base = profile.where(F.col("product").isin(list(products))).select(*BASE_PROFILE_COLUMNS)
    if card is None:
        joined = base.withColumns({
            "status": F.lit(None).cast("string"), "months_on_book": F.lit(None).cast("int"),
            "merchant": F.lit(None).cast("string"),
            "open_to_buy": F.lit(None).cast("decimal(18,2)"),
        })
    else:
        joined = base.join(card.select("account_id", *BASE_CARD_COLUMNS), "account_id", "left")
    return joined.select(
        "account_id", "product", "product_variant", "active_flag", "first_name", "email",
        "credit_limit",
        F.round("credit_limit", 0).cast("decimal(18,0)").alias("credit_limit_rounded"),
        "balance", "status", "months_on_book", "merchant", "open_to_buy",
        "marketable", "digital_optin", "regulatory_optin", "spam_optin",
    )


def exclusion_conditions() -> dict[str, Column]:
    """The exclusion rules as boolean conditions (NULL when unknown)."""
    return {
        "inactive": F.col("active_flag") <= 0,
        "not_marketable": (F.col("marketable") != "Y") | (F.col("digital_optin") != "I"),
        "missing_contact": F.col("first_name").isNull() | F.col("email").isNull(),
        "consent_gap": (F.col("spam_optin") == "I") & F.col("regulatory_optin").isNull(),
        "low_headroom": (F.col("credit_limit") - F.col("balance")) <= dec(300),
        "double_optin": (F.col("spam_optin") == "I") & (F.col("regulatory_optin") == "I"),
    }


EXCLUSION_FLAGS = ("inactive", "not_marketable", "missing_contact", "consent_gap",
                   "low_headroom", "double_optin")


def exclusion_flags(df: DataFrame, extra: Mapping[str, Column] | None = None,
                    null_excludes: Sequence[str] = ()) -> DataFrame:
    """Add one 0/1 column per exclusion rule.

    An unknown condition (NULL) counts as 0, so unknown marketability passes,
    except for the rules named in ``null_excludes``, where unknown excludes.
    ``extra`` adds further rules, e.g. ``non_transactor`` computed elsewhere.
    """
    conds = exclusion_conditions()
    if extra:
        conds.update(extra)
    return df.withColumns({
        name: flag(F.coalesce(cond, F.lit(True)) if name in null_excludes else cond)
        for name, cond in conds.items()})


def reason_column(ordered_rules: Sequence[str]) -> Column:
    """The first rule whose 0/1 flag is 1, else 'passed'."""
    return first_true([(F.col(r) == 1, r) for r in ordered_rules], PASSED)


def waterfall_reason(df: DataFrame, ordered_rules: Sequence[str]) -> DataFrame:
    """Add ``reason``: the first rule that excludes the row, or 'passed'."""
    return df.withColumn("reason", reason_column(ordered_rules))


def eligible_base(df: DataFrame, ordered_rules: Sequence[str]) -> DataFrame:
    """Rows that pass every rule (reason 'passed')."""
    return df.where(reason_column(ordered_rules) == PASSED)


def waterfall_report(df: DataFrame, ordered_rules: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Accounts removed per rule in order, running totals and the number passed,
    overall or per group of the ``by`` columns.

    One aggregate (partial per task, then a small merge) counts every step at
    once, and ``inline`` lays the counts out one row per step, so steps with
    no accounts still appear and no window or join is needed.
    """
    reasons = list(ordered_rules) + [PASSED]
    step = first_true([(F.col("reason") == r, i + 1) for i, r in enumerate(reasons)])
    counted = df.select(*by, step.alias("_step"))
    aggs = [F.count_if(F.col("_step") == i + 1).alias(f"n{i + 1}") for i in range(len(reasons))]
    totals = counted.groupBy(*by).agg(*aggs, F.count(F.lit(1)).alias("total"))
    rows = []
    for i, reason in enumerate(reasons):
        running = sum((F.col(f"n{j + 1}") for j in range(i + 1)), F.lit(0))
        excluded = sum((F.col(f"n{j + 1}") for j in range(min(i + 1, len(reasons) - 1))),
                       F.lit(0))
        rows.append(F.struct(
            F.lit(i + 1).alias("step"),
            F.lit(reason).alias("reason"),
            F.col(f"n{i + 1}").cast("long").alias("accounts"),
            running.cast("long").alias("running_total"),
            (F.col("total") - excluded).cast("long").alias("remaining"),
            F.col("total").cast("long").alias("total"),
        ))
    return totals.select(*by, F.inline(F.array(*rows)))


def transactor_flag(accounts: DataFrame, txns: DataFrame, window: tuple[dt.date, dt.date],
                    types: Sequence[str], units: Sequence[int],
                    exclude_types: Sequence[str] = ()) -> DataFrame:
    """Add ``non_transactor``: 1 when the account has no qualifying purchase.

    A qualifying purchase is any row of the listed types and business units
    dated in the window, of any amount. With ``exclude_types`` (such as
    interest), an account with any row of those types in the window is a
    non-transactor too. The rows are reduced to one per account first (a
    partial aggregate, so a hot account costs one row per task) and then
    left-joined, so the account side is never fanned out.
    """
    dated = F.col("business_unit").isin(list(units)) & in_window(txns, window)
    kinds = list(types) + list(exclude_types)
    per_account = (
        txns.where(dated & F.col("txn_type").isin(kinds))
        .groupBy("account_id")
        .agg(F.max(F.col("txn_type").isin(list(types))).alias("_bought"),
             F.max(F.col("txn_type").isin(list(exclude_types)) if exclude_types else F.lit(False))
             .alias("_excluded"))
    )
    non = F.col("_bought").isNull() | ~F.col("_bought") | F.coalesce(F.col("_excluded"), F.lit(False))
    return (accounts.join(per_account, "account_id", "left")
            .withColumn("non_transactor", flag(non))
            .drop("_bought", "_excluded"))


def suppress(df: DataFrame, column: str, values: Sequence[str], keep_null: bool = False) -> DataFrame:
    """Drop rows whose ``column`` is one of ``values``; NULL goes too unless kept."""
    cond = ~F.col(column).isin(list(values))
    if keep_null:
        cond = F.coalesce(cond, F.lit(True))
    return df.where(cond)
