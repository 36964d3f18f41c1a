"""Propensity scores: how an account's card spend is likely to change next quarter.

Accounts are put into cells by their monthly spend in a quarter. What the accounts of a cell did
in the quarter after it gives the probabilities for accounts that are in that cell now.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reachwise.functions.columns import dec
from reachwise.operators.spend import distinct_transactions
from reachwise.sources.tables import Tables

CLASSES = ("over", "under", "less", "inactive")
#: Monthly spend at which the next cell begins; accounts without spend are a cell of their own.
CELL_STARTS = (0, 100, 500, 1500)
#: Growth in monthly spend above which an account counts as 'over'.
OVER = 500
#: Accounts with the overall shares that are added to each cell, so that small cells stay near them.
PRIOR = 5
SCORED_AT = dt.date(2023, 9, 30)


def spend_class(earlier: Column, later: Column) -> Column:
    """Class of an account by its spend in two quarters that follow each other."""
    growth = later - earlier
    return (F.when(later == 0, "inactive").when(growth > 3 * OVER, "over")
            .when(growth > 0, "under").otherwise("less"))


def spend_cell(quarter: Column) -> Column:
    """Number of the cell, from 0, that a quarter's spend falls into."""
    first, *more = [F.when((quarter > 0) & (quarter >= 3 * start), 1).otherwise(0) for start in CELL_STARTS]
    return sum(more, first)


def two_quarters(accounts: DataFrame, txns: DataFrame, until: dt.date) -> DataFrame:
    """Each account's scheme purchases in the quarter up to ``until`` and in the one before it."""
    end = F.date_add(F.lit(until), 1)
    start, middle = F.add_months(end, -6), F.add_months(end, -3)
    used = txns.where((F.col("txn_type") == "SCH") & (F.col("amount") > 0)
                      & (F.col("txn_date") >= start) & (F.col("txn_date") < end))
    late = F.col("txn_date") >= middle
    spent = distinct_transactions(used).groupBy("account_id").agg(
        F.sum(F.when(~late, F.col("amount"))).alias("earlier"),
        F.sum(F.when(late, F.col("amount"))).alias("later"))
    return accounts.join(spent, "account_id", "left").withColumns(
        {c: F.coalesce(c, dec(0)) for c in ("earlier", "later")})


def class_shares(spend: DataFrame) -> list[list[float]]:
    """Probability of each class for each cell, from what followed the earlier quarter.

    Only one count per cell and class reaches the driver. Without accounts all classes are
    equally likely.
    """
    counts = [[0] * len(CLASSES) for _ in range(len(CELL_STARTS) + 1)]
    observed = spend.groupBy(spend_cell(F.col("earlier")).alias("cell"),
                             spend_class(F.col("earlier"), F.col("later")).alias("class")).count()
    for r in observed.collect():
        counts[r["cell"]][CLASSES.index(r["class"])] = r["count"]
    overall = [sum(c) for c in zip(*counts)]
    total = sum(overall)
    shares = [n / total if total else 1 / len(CLASSES) for n in overall]
    return [[(n + PRIOR * s) / (sum(row) + PRIOR) for n, s in zip(row, shares)] for row in counts]


def score(spend: DataFrame, shares: Sequence[Sequence[float]]) -> DataFrame:
    """Adds ``p_<class>``, the probabilities for the quarter after the later one."""
    cell = spend_cell(F.col("later")) + 1
    return spend.withColumns({f"p_{name}": F.element_at(F.array(*map(F.lit, of_cells)), cell)
                              for name, of_cells in zip(CLASSES, zip(*shares))})


def propensity_scores(spark: SparkSession, root: str, until: dt.date = SCORED_AT) -> DataFrame:
    """How likely each account is to spend more, less or nothing in the quarter after ``until``.

    ``until`` is the last day of a quarter; later transactions are not read.
    """
    t = Tables(spark, root)
    spend = two_quarters(t.account_profile.select("account_id", "product"), t.card_txns, until)
    return score(spend, class_shares(spend)).select(
        "account_id", "product", F.lit(f"{until:%Y%b}").alias("score_month"), *[f"p_{c}" for c in CLASSES])
