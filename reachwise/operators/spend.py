"""Spend baselines and score preparation.

Transactions are the largest input and can be skewed (one account may hold a
large share of rows). Every operator here filters first, removes redelivered
copies by ``txn_id`` (a shuffle on the uniform transaction id, never on the
account), and aggregates with Spark's partial aggregation, so a hot account
is combined inside each map task before anything is shuffled by account.
"""

from __future__ import annotations

from collections.abc import Sequence
import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachwise.functions.columns import MONEY, first_true, round_money


def distinct_transactions(txns: DataFrame) -> DataFrame:
    """One row per ``txn_id``; rows equal in txn_id are copies of one another.

    A landed table (partitioned by month) holds each id once already.
    """
    if "txn_month" in txns.columns:
        return txns
    return txns.dropDuplicates(["txn_id"])


def in_window(txns: DataFrame, window: tuple[dt.date, dt.date]):
    """Transaction-date window condition; on a landed table partitioned by
    transaction month it also names the months, so whole partitions outside
    the window are never read."""
    start, end = window
    cond = F.col("txn_date").between(F.lit(start), F.lit(end))
    if "txn_month" in txns.columns:
        cond = cond & F.col("txn_month").between(f"{start:%Y%m}", f"{end:%Y%m}")
    return cond


def scheme_purchases(txns: DataFrame, window: tuple[dt.date, dt.date], units: Sequence[int],
                     types: Sequence[str] = ("SCH",), positive_only: bool = True) -> DataFrame:
    """Distinct transactions of the given types and units inside the window."""
    cond = (F.col("txn_type").isin(list(types))
            & F.col("business_unit").isin(list(units))
            & in_window(txns, window))
    if positive_only:
        cond = cond & (F.col("amount") > 0)
    return distinct_transactions(txns.where(cond))


def month_key(date_col: str = "txn_date"):
    return F.date_format(F.col(date_col), "yyyyMM")


def quarter_label(month_col, quarters: Sequence[tuple[str, str, str]]):
    return first_true([(month_col.between(lo, hi), q) for q, lo, hi in quarters])


def enrich_transactions(txns: DataFrame, window: tuple[dt.date, dt.date],
                        quarters: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Distinct transactions in the window with month, age, defaults and flags.

    The flags keep the travel campaign's rules: the online flag passes other entry
    modes through, and the combined international flags are 'Unknown' whenever
    either input is missing.
    """
    start, end = window
    online = F.col("entry_mode") == "CARDNOTPRESENT_ONLINE"
    intl = F.col("international") == 1
    either_null = F.col("entry_mode").isNull() | F.col("international").isNull()
    mk = month_key()
    base = distinct_transactions(txns.where(in_window(txns, window)))
    return base.select(
        "txn_id", "account_id", "txn_date", "txn_type", "amount",
        mk.alias("month_key"),
        F.datediff(F.col("txn_date"), F.lit(end)).alias("days_from_end"),
        F.coalesce(F.col("category"), F.lit("UNKNOWN")).alias("category"),
        F.coalesce(F.col("merchant_name"), F.col("txn_type")).alias("merchant"),
        first_true([(F.col("international") == 1, "International"),
                    (F.col("international") == 0, "Domestic")], "Unknown").alias("region"),
        F.when(online, "Y").when(F.col("entry_mode").isNull(), "UNKNOWN")
        .otherwise(F.col("entry_mode")).alias("online"),
        F.when(either_null, "Unknown").when(online & intl, "Y").otherwise("N").alias("intl_online"),
        F.when(either_null, "Unknown").when(~online & intl, "Y").otherwise("N").alias("intl_other"),
        F.when(F.col("wallet_type").isNull(), 0).otherwise(1).alias("wallet"),
        quarter_label(mk, quarters).alias("quarter"),
        "business_unit",
    )


def monthly_spend_summary(enriched: DataFrame, units: Sequence[int],
                          dims: Sequence[str] = ("region", "online")) -> DataFrame:
    """Positive scheme purchases per account, month and dimensions."""
    rows = enriched.where((F.col("txn_type") == "SCH") & (F.col("amount") > 0)
                          & F.col("business_unit").isin(list(units)))
    return (rows.groupBy("account_id", "month_key", *dims)
            .agg(F.first("quarter").alias("quarter"),
                 F.sum("amount").cast(MONEY).alias("spend"),
                 F.count(F.lit(1)).alias("txns"),
                 F.sum(F.when(F.col("region") == "International", F.col("amount"))
                       .otherwise(F.lit(0).cast(MONEY))).cast(MONEY).alias("intl_spend"))
            .select("account_id", "month_key", *dims, "quarter", "spend", "txns", "intl_spend"))


def active_month_average(purchases: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Spend, count, active months and average spend per active month.

    Two aggregation levels: first per key and month (partial aggregation makes
    a hot account cheap), then per key. The average is computed in decimal and
    rounded half away from zero to cents.
    """
    monthly = (purchases.withColumn("_month", month_key())
               .groupBy(*keys, "_month")
               .agg(F.sum("amount").alias("_spend"), F.count(F.lit(1)).alias("_n")))
    per_key = monthly.groupBy(*keys).agg(
        F.sum("_spend").alias("spend"),
        F.sum("_n").alias("txns"),
        F.count(F.lit(1)).alias("active_months"),
    )
    return per_key.select(
        *keys,
        F.col("spend").cast(MONEY).alias("spend"),
        F.col("txns").cast("long").alias("txns"),
        F.col("active_months").cast("long").alias("active_months"),
        round_money(F.col("spend") / F.col("active_months")).alias("avg_monthly"),
    )


def period_average_spend(purchases: DataFrame, quarters: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Quarterly average monthly international spend and whole-year averages.

    Per account and month: total and international totals. Then per account:
    for each quarter, international spend over months with international spend
    in that quarter (0.00 when none); the rounded mean of the four quarters; the
    overall and international averages per active month.
    """
    intl = F.col("international") == 1
    monthly = (purchases.withColumn("_month", month_key())
               .groupBy("account_id", "_month")
               .agg(F.sum("amount").alias("_all"),
                    F.sum(F.when(intl, F.col("amount"))).alias("_intl")))
    aggs = []
    for q, lo, hi in quarters:
        inq = F.col("_month").between(lo, hi) & F.col("_intl").isNotNull()
        aggs.append(F.sum(F.when(inq, F.col("_intl"))).alias(f"_{q}_s"))
        aggs.append(F.count_if(inq).alias(f"_{q}_m"))
    per_acct = monthly.groupBy("account_id").agg(
        *aggs,
        F.sum("_all").alias("_all_s"), F.count(F.lit(1)).alias("_all_m"),
        F.sum("_intl").alias("_intl_s"), F.count("_intl").alias("_intl_m"),
    )
    zero = F.lit(0).cast(MONEY)
    qcols = {}
    for i, (q, _, _) in enumerate(quarters):
        qcols[f"q{i + 1}"] = F.when(F.col(f"_{q}_m") > 0,
                                    round_money(F.col(f"_{q}_s") / F.col(f"_{q}_m"))).otherwise(zero)
    out = per_acct.select("account_id", *[v.alias(k) for k, v in qcols.items()],
                          "_all_s", "_all_m", "_intl_s", "_intl_m")
    qsum = sum((F.col(k) for k in qcols), F.lit(0).cast(MONEY))
    return out.select(
        "account_id", *qcols.keys(),
        round_money(qsum / F.lit(len(qcols))).alias("quarter_mean"),
        round_money(F.col("_all_s") / F.col("_all_m")).alias("overall_avg"),
        F.when(F.col("_intl_m") > 0, round_money(F.col("_intl_s") / F.col("_intl_m")))
        .alias("intl_avg"),
    )


SCORE_COLUMNS = ("p_over", "p_under", "p_less", "p_inactive")


def combine_scores(scores: DataFrame, month: str, products: Sequence[str]) -> DataFrame:
    """One scoring month's scores for a product group, exact repeats removed."""
    return (scores.where((F.col("score_month") == month) & F.col("product").isin(list(products)))
            .select("account_id", "product", "score_month", *SCORE_COLUMNS)
            .distinct())


def combine_scores_sql(scores: DataFrame, month: str, products: Sequence[str]) -> DataFrame:
    """The same selection written in Spark SQL over a DataFrame argument, with
    the month and product list bound as named parameters (never spliced into
    the text), for teams that keep campaign rules as SQL."""
    return scores.sparkSession.sql(
        """SELECT DISTINCT account_id, product, score_month, p_over, p_under, p_less, p_inactive
           FROM {scores}
           WHERE score_month = :month AND array_contains(:products, product)""",
        args={"month": month, "products": F.array(*[F.lit(p) for p in products])},
        scores=scores)
