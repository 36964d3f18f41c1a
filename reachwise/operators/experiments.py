"""Experiment design: exact random splits, holdouts, hash holdouts and seeds.

Randomness is a salted md5 of the row key, so every draw is a pure function of
(salt, key): it does not move with partitioning, retries or run order, a lost
executor recomputes the same members, and different salts give independent
draws.

Exact per-stratum quotas need each row's rank inside its stratum. A plain
``row_number() OVER (PARTITION BY stratum ...)`` sorts each stratum in a single
task, and campaigns have three or four huge strata. Instead each row falls in
one of ``buckets`` contiguous ranges of its hash, and a small table of counts
per (stratum, bucket) tells which bucket holds the last chosen row. Only that
bucket's rows are ranked; every other row is chosen or not by its bucket. The
result equals the plain window rank, without sorting or moving the rest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reachwise.functions.columns import HASH_BITS, exact_floor_share, hash_bucket_100, salted_hash
from reachwise.presets import CampaignMeta
from reachwise.session import materialize

DEFAULT_BUCKETS_LOG2 = 10


def draw(df: DataFrame, keys: Sequence[str], strata: Sequence[str], share: str, salt: str,
         out: str, buckets_log2: int = DEFAULT_BUCKETS_LOG2,
         tiebreak: Sequence[str] = ()) -> DataFrame:
    """Add ``out``: true for exactly floor(share * n) random rows of each stratum.

    The order is (salted hash, key, tiebreak columns), so the choice is
    deterministic whenever those columns tell rows apart; rows equal in all of
    them are interchangeable. NULL strata form one stratum. The rows are read
    three times (counts, the ranked bucket, the others), so they are
    checkpointed first; else each further draw would triple the work before it.
    """
    h = salted_hash(salt, *keys)
    drawn = materialize(df).withColumns({"_h": h, "_b": F.shiftright(h, HASH_BITS - buckets_log2), "_all": F.lit(0)})
    strata = [*strata, "_all"]
    sk = [f"_s{i}" for i in range(len(strata))]
    counts = (drawn.groupBy(*[F.col(s).alias(k) for s, k in zip(strata, sk)], "_b")
              .agg(F.count(F.lit(1)).alias("_cnt")))
    whole = Window.partitionBy(*sk)
    upto = F.sum("_cnt").over(whole.orderBy("_b").rowsBetween(Window.unboundedPreceding, 0))
    quota = exact_floor_share(share, F.sum("_cnt").over(whole))
    # The bucket that holds the last chosen row, and how many are chosen from it.
    cuts = (counts.select(*sk, F.col("_b").alias("_cut"), (quota - upto + F.col("_cnt")).alias("_need"),
                          (upto >= quota).alias("_reached"))
            .where("_reached").groupBy(*sk).agg(F.min("_cut").alias("_cut"),
                                                F.min_by("_need", "_cut").alias("_need")))
    cond = [F.col(s).eqNullSafe(F.col(k)) for s, k in zip(strata, sk)]
    # One row per stratum: a few tiers, arms or products by the campaign's design.
    placed = drawn.join(F.broadcast(cuts), cond) 
    within = Window.partitionBy(*strata, "_b").orderBy("_h", *keys, *tiebreak)
    sure = placed.where(F.col("_b") != F.col("_cut")).withColumn(out, F.col("_b") < F.col("_cut"))
    edge = (placed.where(F.col("_b") == F.col("_cut"))
            .withColumn(out, F.row_number().over(within) <= F.col("_need")))
    return sure.unionByName(edge).drop("_h", "_b", "_all", "_cut", "_need", *sk)


def stratified_holdout(df: DataFrame, keys: Sequence[str], strata: Sequence[str], fraction: str,
                       salt: str, out: str = "control_group",
                       tiebreak: Sequence[str] = ()) -> DataFrame:
    """Mark exactly floor(fraction * n) rows of each stratum of n rows with 'Y'."""
    drawn = draw(df, keys, strata, fraction, salt, "_in", tiebreak=tiebreak)
    return drawn.withColumn(out, F.when(F.col("_in"), "Y").otherwise("N")).drop("_in")


def split_arms(df: DataFrame, keys: Sequence[str], strata: Sequence[str], share: str, salt: str,
               first_arm: str, rest: Column, out: str = "segment",
               tiebreak: Sequence[str] = ()) -> DataFrame:
    """Exactly floor(share * n) rows per stratum get ``first_arm``; the rest get
    ``rest`` (a label or a rule such as a partner segment)."""
    drawn = draw(df, keys, strata, share, salt, "_in", tiebreak=tiebreak)
    return drawn.withColumn(out, F.when(F.col("_in"), F.lit(first_arm)).otherwise(rest)).drop("_in")


def nested_split(df: DataFrame, keys: Sequence[str], strata: Sequence[str],
                 arms: tuple[str, str, str], share: str, salt: str, second_share: str,
                 second_salt: str, rank_within_parent: bool = False, out: str = "arm") -> DataFrame:
    """Three arms from two independent draws.

    Draw 1 gives exactly floor(share * n) rows the first arm. Draw 2 ranks
    again with another salt: by default over all n rows, so a remaining row
    whose second rank is within floor(second_share * n) gets the second arm and
    the two remaining arms are only about equal; with ``rank_within_parent``
    the second draw ranks only the remaining m rows and the second arm holds
    exactly floor(second_share * m).
    """
    first, second, third = arms
    one = draw(df, keys, strata, share, salt, "_in1")
    if rank_within_parent:
        rest = draw(one.where(~F.col("_in1")), keys, strata, second_share, second_salt, "_in2")
        two = rest.unionByName(one.where(F.col("_in1")).withColumn("_in2", F.lit(False)))
    else:
        two = draw(one, keys, strata, second_share, second_salt, "_in2")
    arm = F.when(F.col("_in1"), first).when(F.col("_in2"), second).otherwise(third)
    return two.withColumn(out, arm).drop("_in1", "_in2")


def hash_holdout(key: str | Column, percent: int = 10) -> Column:
    """'Y' when the key's fixed hash bucket (0-99) is below ``percent``.

    Membership depends only on the key, so it is stable across daily runs and
    as the cohort grows; the control share is approximate (binomial).
    """
    return F.when(hash_bucket_100(key) < percent, "Y").otherwise("N")


def _pick(rows: DataFrame, groups: Sequence[str], order: Column, how: str = "min") -> DataFrame:
    """One whole row per group: the row with the smallest (or largest) ``order``.

    ``min_by``/``max_by`` are ordinary aggregates, so they combine inside each
    map task and a large group never lands whole in one task.
    """
    cols = rows.columns
    pick = F.min_by if how == "min" else F.max_by
    return (rows.groupBy(*[F.col(g).alias(f"_g_{g}") for g in groups])
            .agg(pick(F.struct(*cols), order).alias("_row"))
            .select("_row.*"))


def spend_and_get_seeds(audience: DataFrame, groups: Sequence[str], keys: Sequence[str],
                        salts: tuple[str, str, str], control: str = "control_group",
                        target: str = "target", source: str = "customer_id") -> DataFrame:
    """Test seeds in the four spend-and-get scenarios, copied from real rows.

    1. per group and control flag, a row with the highest target;
       treatment activated 'Y' / qualified 'N', control 'N' / 'N';
    2. per group, the second treatment row of a random order ('Y', 'Y'),
       absent when the group has a single treatment row;
    3. a random treatment row per group ('N', 'Y');
    4. another independent random treatment row per group ('N', 'N').

    One aggregate per (group, control flag) picks scenarios 1, 3 and 4 and
    the first row of scenario 2's order; a second aggregate over the rows
    after that first one picks scenario 2. Both merge inside each task.
    """
    s2, s3, s4 = salts
    cols = audience.columns
    row = F.struct(*cols)
    h2 = F.struct(salted_hash(s2, *keys).alias("h"), *[F.col(k) for k in keys])
    tie = salted_hash(f"{s2}:tie", *keys)
    gk = [f"_g_{g}" for g in groups]
    per_group = audience.groupBy(*[F.col(g).alias(k) for g, k in zip(groups, gk)],
                                 F.col(control).alias("_ctl")).agg(
        F.max_by(row, F.struct(F.col(target), tie)).alias("_s1"),
        F.min_by(row, salted_hash(s3, *keys)).alias("_s3"),
        F.min_by(row, salted_hash(s4, *keys)).alias("_s4"),
        F.min(h2).alias("_first"))
    is_treat = F.col("_ctl") == "N"
    picked = per_group.select(F.inline(F.array(
        F.struct(F.lit(1).alias("scenario"), F.col("_s1").alias("_row")),
        F.struct(F.lit(3).alias("scenario"), F.when(is_treat, F.col("_s3")).alias("_row")),
        F.struct(F.lit(4).alias("scenario"), F.when(is_treat, F.col("_s4")).alias("_row")),
    ))).where(F.col("_row").isNotNull()).select("scenario", "_row.*")

    # The second row by position: another row with the first one's key, if there is one.
    firsts = per_group.where(is_treat).select(*gk, "_first")
    cond = [F.col(g).eqNullSafe(F.col(k)) for g, k in zip(groups, gk)]
    is_first = h2 == F.col("_first")
    second = (audience.where(F.col(control) == "N").join(F.broadcast(firsts), cond).groupBy(*gk)
              .agg(F.count_if(is_first).alias("_same"),
                   F.max_by(row, F.when(is_first, F.xxhash64(*cols))).alias("_copy"),
                   F.min_by(row, F.when(~is_first, h2)).alias("_next"))
              .select(F.when(F.col("_same") > 1, F.col("_copy")).otherwise(F.col("_next")).alias("_row"))
              .where(F.col("_row").isNotNull()).select(F.lit(2).alias("scenario"), "_row.*"))

    seeds = picked.unionByName(second.select("scenario", *cols))
    sc = F.col("scenario")
    activated = (F.when(sc == 1, F.when(F.col(control) == "N", "Y").otherwise("N"))
                 .when(sc == 2, "Y").otherwise("N"))
    qualified = F.when(sc.isin(2, 3), "Y").otherwise("N")
    return seeds.withColumns({"source_id": F.col(source), "offer_activated": activated,
                              "spend_qualified": qualified})


def rate_seeds(audience: DataFrame, groups: Sequence[str], keys: Sequence[str], salt: str,
               control: str = "control_group", source: str = "customer_id") -> DataFrame:
    """Rate-experiment seeds: one random row per group and control flag.

    Scenario 1 activates treatment seeds ('Y') and not control ones ('N');
    scenario 2 is the same source row with 'N'.
    """
    picked = _pick(audience, [*groups, control], salted_hash(salt, *keys))
    one = picked.withColumns({
        "scenario": F.lit(1), "source_id": F.col(source),
        "offer_activated": F.when(F.col(control) == "N", "Y").otherwise("N"),
    })
    two = picked.withColumns({"scenario": F.lit(2), "source_id": F.col(source),
                              "offer_activated": F.lit("N")})
    return one.unionByName(two)


def append_seeds(seeds: DataFrame, order: Sequence[str], product: str = "product",
                 tag: str = "SEED", out: str = "customer_id") -> DataFrame:
    """Re-key seeds as TEST_<product>_<tag>_<n>, n numbering all seeds in order.

    The numbering window has no partition, but it runs over the seed rows only,
    whose count is bounded by groups x scenarios, never by the audience size.
    """
    n = F.row_number().over(Window.orderBy(*[F.col(c).asc_nulls_first() for c in order],
                                           F.col("source_id")))
    return seeds.withColumn(out, F.concat(F.lit("TEST_"), F.col(product), F.lit(f"_{tag}_"),
                                          n.cast("string")))


def validate_dates(meta: CampaignMeta) -> None:
    """Reject a campaign whose end date is before its start date."""
    if meta.end < meta.start:
        raise ValueError(f"campaign {meta.campaign_id}: end {meta.end} is before start {meta.start}")


def stamp_campaign(df: DataFrame, meta: CampaignMeta, with_channel: bool = False) -> DataFrame:
    """Add campaign id, expiry/start/end dates, optional channel, blank activation."""
    validate_dates(meta)
    cols = {
        "campaign_id": F.lit(meta.campaign_id).cast("long"),
        "expiry_date": F.lit(meta.expiry).cast("date"),
        "campaign_start": F.lit(meta.start).cast("date"),
        "campaign_end": F.lit(meta.end).cast("date"),
        "offer_activated": F.lit(""),
    }
    if with_channel:
        cols["channel"] = F.lit(meta.channel).cast("string")
    return df.withColumns(cols)
