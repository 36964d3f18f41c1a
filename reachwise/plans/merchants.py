"""Bringing the spellings of one merchant together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachwise import presets as P
from reachwise.operators.onboarding import strip_markers
from reachwise.session import materialize
from reachwise.sources.tables import Tables

#: Two names are alike if at most one character in so many of the longer one has to change.
CHARACTERS_PER_EDIT = 4


def alike_names(names: DataFrame) -> DataFrame:
    """Pairs (name, other) of different names that few edits turn into each other.

    A name of n characters may differ in k = n / 4. Cut into k + 1 pieces, it then shares a piece
    with any shorter name that is alike, at most k places away. So names meet only where they
    share a piece, and only those pairs are measured.
    """
    longer = names.select(F.col("name").alias("other"), F.length("name").alias("n"))
    edits = F.floor(F.col("n") / CHARACTERS_PER_EDIT).cast("int")
    cut = lambda k: F.floor(k * F.col("n") / (edits + 1)).cast("int")
    pieces = longer.withColumn("piece", F.explode(F.sequence(F.lit(0), edits))).withColumn("at", cut(F.col("piece")))
    size = cut(F.col("piece") + 1) - F.col("at")
    pieces = pieces.withColumn("text", F.substring(F.col("other"), F.col("at") + 1, size))

    length = F.length("name")
    most = F.floor(length * CHARACTERS_PER_EDIT / (CHARACTERS_PER_EDIT - 1)).cast("int") + 1
    probes = names.withColumn("n", F.explode(F.sequence(length, most))).where(F.col("n") - edits <= length)
    probes = probes.withColumn("piece", F.explode(F.sequence(F.lit(0), edits))).withColumn("at", cut(F.col("piece")))
    first, last = F.greatest(F.col("at") - edits, F.lit(0)), F.least(F.col("at") + edits, length - size)
    places = F.when(first <= last, F.sequence(first, last))
    probes = probes.withColumn("size", size).withColumn("place", F.explode(places)).select(
        "name", "n", "piece", F.substring(F.col("name"), F.col("place") + 1, F.col("size")).alias("text")).distinct()
    met = probes.join(pieces, ["n", "piece", "text"]).where("name != other").select("name", "other", "n").distinct()
    return met.where(F.levenshtein("name", "other") <= edits).select("name", "other")


def linked_groups(names: DataFrame, links: DataFrame) -> DataFrame:
    """``name`` and ``first_name``, the smallest name that a chain of links leads to.

    Each round passes every name's smallest known name on to its neighbours, until none
    changes: as many rounds as the longest chain of spellings has links.
    """
    both = materialize(links.union(links.select("other", "name")).distinct())
    groups = names.select("name", F.col("name").alias("first_name"))
    while True:
        offered = both.join(groups, "name").groupBy(F.col("other").alias("name")).agg(F.min("first_name").alias("_offer"))
        moved = materialize(groups.join(offered, "name", "left").select(
            "name", F.least("first_name", "_offer").alias("first_name"), (F.col("_offer") < F.col("first_name")).alias("_moved")))
        groups = moved.drop("_moved")
        if moved.where("_moved").isEmpty():
            return groups


def group_spellings(merchants: DataFrame, markers: tuple[str, ...] = P.ONBOARDING.markers) -> DataFrame:
    """Each ``merchant`` with its ``accounts``, and the name and accounts of its group.

    Country markers, outer white space and case do not count. A group is named after its
    spelling with the most accounts, of equals the first one.
    """
    name = F.lower(F.regexp_replace(strip_markers(F.col("merchant"), markers), r"(?U)^\s+|\s+$", ""))
    spelled = materialize(merchants.where("merchant is not null").groupBy("merchant").agg(
        F.count(F.lit(1)).alias("accounts")).withColumn("name", name))
    names = spelled.select("name").distinct()
    grouped = spelled.join(linked_groups(names, alike_names(names)), "name")
    chosen = grouped.groupBy("first_name").agg(
        F.min(F.struct(-F.col("accounts"), "merchant"))["merchant"].alias("group_name"), F.sum("accounts").alias("group_accounts"))
    return grouped.join(chosen, "first_name").select("merchant", "accounts", "group_name", "group_accounts")


def merchant_groups(spark: SparkSession, root: str) -> DataFrame:
    """The originating merchants of all card accounts, with their spellings brought together."""
    return group_spellings(Tables(spark, root).card_accounts)


MERCHANT_GROUPS_SQL = r"""
WITH RECURSIVE spelled AS (
  SELECT merchant, count(*) AS accounts, lower(regexp_replace(replace(replace(merchant, 'NZ ', ''), ' NZ', ''), '^\s+|\s+$', '', 'g')) AS name
  FROM card_accounts WHERE merchant IS NOT NULL GROUP BY merchant
), linked AS (
  SELECT a.merchant, b.merchant AS other FROM spelled a JOIN spelled b
    ON levenshtein(a.name, b.name) <= greatest(length(a.name), length(b.name)) // 4
), reached AS (
  SELECT merchant, merchant AS other FROM spelled
  UNION SELECT r.merchant, l.other FROM reached r JOIN linked l ON r.other = l.merchant
)
SELECT r.merchant, any_value(own.accounts) AS accounts, arg_min(r.other, (-s.accounts, r.other)) AS group_name,
  sum(s.accounts)::BIGINT AS group_accounts
FROM reached r JOIN spelled s ON r.other = s.merchant JOIN spelled own ON own.merchant = r.merchant GROUP BY r.merchant
"""
