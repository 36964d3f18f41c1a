"""Crediting purchases to the messages that customers opened before them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reachwise.operators.spend import distinct_transactions
from reachwise.sources.tables import Tables

PURCHASE_COLUMNS = ("txn_id", "account_id", "txn_date", "amount")


def credit_last_opening(purchases: DataFrame, openings: DataFrame, days: int = 14) -> DataFrame:
    """Add the last opening of up to ``days`` days before each purchase, or NULLs without one.

    ``purchases`` has account_id and txn_date, ``openings`` has account_id, campaign_id and
    opened_at. A purchase has no time of day, so openings of its own day count; of openings at
    the same time, the one with the smallest campaign_id does. Repeated openings change nothing.

    The credit depends on account and date alone. So each account's openings are laid out by the
    dates that they cover, which ends where the next one begins, and purchases look theirs up by
    an equal key: no purchase is sorted or ranked, however many an account has.
    """
    opened = F.to_date("opened_at")
    last = F.max(F.struct("opened_at", (-F.col("campaign_id")).alias("_minus_id"))).alias("_last")
    by_day = (openings.where("account_id is not null and opened_at is not null")
              .groupBy("account_id", opened.alias("_day")).agg(last))
    following = F.lead("_day").over(Window.partitionBy("account_id").orderBy("_day"))
    until = F.least(F.date_add("_day", days), F.date_sub(following, 1))
    covered = by_day.withColumn("_until", until).select(
        "account_id", F.explode(F.sequence("_day", "_until")).alias("txn_date"),
        (-F.col("_last._minus_id")).alias("campaign_id"), F.col("_last.opened_at").alias("opened_at"))
    return purchases.join(covered, ["account_id", "txn_date"], "left").withColumn(
        "days_since_open", F.datediff("txn_date", F.to_date("opened_at")))


def purchase_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Every purchase with the campaign whose message its customer opened last before it."""
    t = Tables(spark, root)
    bought = (F.col("txn_type") == "SCH") & (F.col("amount") > 0)
    purchases = [distinct_transactions(txns.where(bought)).select(*PURCHASE_COLUMNS)
                 for txns in (t.card_txns, t.followup_txns)]
    contacts = t.contact_history.select(F.col("customer_id").alias("account_id"), "campaign_id", "opened_at")
    events = t.message_events.where("event_kind = 'OPEN'").select(
        F.col("customer_id").alias("account_id"), "campaign_id", F.col("captured_at").alias("opened_at"))
    credited = credit_last_opening(purchases[0].unionByName(purchases[1]), contacts.unionByName(events))
    return credited.select(*PURCHASE_COLUMNS, "campaign_id", "opened_at", "days_since_open")


PURCHASE_ATTRIBUTION_SQL = """
WITH bought AS (
  SELECT DISTINCT txn_id, account_id, txn_date, amount FROM card_txns WHERE txn_type = 'SCH' AND amount > 0
  UNION ALL
  SELECT DISTINCT txn_id, account_id, txn_date, amount FROM followup_txns WHERE txn_type = 'SCH' AND amount > 0
), openings AS (
  SELECT customer_id, campaign_id, opened_at FROM contact_history WHERE opened_at IS NOT NULL
  UNION SELECT customer_id, campaign_id, captured_at FROM message_events WHERE event_kind = 'OPEN'
), ranked AS (
  SELECT b.*, o.campaign_id, o.opened_at, txn_date - CAST(opened_at AS DATE) AS days_since_open,
    row_number() OVER (PARTITION BY txn_id ORDER BY opened_at DESC NULLS LAST, campaign_id) AS place
  FROM bought b LEFT JOIN openings o
    ON customer_id = account_id AND CAST(opened_at AS DATE) BETWEEN txn_date - 14 AND txn_date
)
SELECT * EXCLUDE (place) FROM ranked WHERE place = 1
"""
