"""Segmentation and offers: tiers, score ranking, partner segments, targets."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reachwise.functions.columns import MONEY, ceil_to_step, dec, first_true, isin_or_false
from reachwise.presets import SpendTier


def tier_condition(tier: SpendTier, baseline: Column) -> Column:
    """The tier's spend band on ``baseline`` OR its score cut-off."""
    band = None
    if tier.low is not None:
        lo = baseline >= dec(tier.low) if tier.low_inclusive else baseline > dec(tier.low)
        band = lo
    if tier.high is not None:
        hi = baseline <= dec(tier.high) if tier.high_inclusive else baseline < dec(tier.high)
        band = hi if band is None else band & hi
    if tier.null_or_zero:
        band = baseline.isNull() | band if band is not None else baseline.isNull()
    score = F.col(tier.score_col) >= dec(tier.score_cut, 4, 2)
    return score if band is None else band | score


def assign_tier(df: DataFrame, tiers: Sequence[SpendTier], baseline: str) -> DataFrame:
    """Add ``tier``: the first tier whose band or score cut-off holds, else NULL.

    A high score outranks spend because the tiers are tested in order and each
    accepts either condition.
    """
    base = F.col(baseline)
    return df.withColumn("tier", first_true([(tier_condition(t, base), t.name) for t in tiers]))


def rank_by_scores(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Add ``score_rank``: 1 + rows strictly ahead in score order (descending,
    NULLs last), so rows with equal scores share a rank.

    A global rank would sort the whole input in one task. Instead the rows are
    first reduced to distinct score tuples with counts (a partial aggregate, so
    a value held by many rows costs one row per task). The tuples are ranked
    per value of the leading score, whose range is small (about a hundred
    values), with per-value offsets from a tiny table, and the ranks are
    joined back on the tuple.
    """
    lead = cols[0]
    order = [F.col(c).desc_nulls_last() for c in cols]
    tuples = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    per_lead = tuples.groupBy(lead).agg(F.sum("_n").alias("_lead_n"))
    lead_offsets = per_lead.select(
        F.col(lead).alias("_lead"),
        (F.coalesce(F.sum("_lead_n").over(
            Window.orderBy(F.col(lead).desc_nulls_last())
            .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).alias("_offset"),
    )
    within = Window.partitionBy(lead).orderBy(*order)
    ranked = (tuples
              .withColumn("_ahead", F.coalesce(F.sum("_n").over(
                  within.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
              .join(lead_offsets, F.col(lead).eqNullSafe(F.col("_lead")))
              .select(*[F.col(c).alias(f"_k_{c}") for c in cols],
                      (F.col("_offset") + F.col("_ahead") + 1).cast("long").alias("score_rank")))
    cond = [F.col(c).eqNullSafe(F.col(f"_k_{c}")) for c in cols]
    return df.join(ranked, cond).drop(*[f"_k_{c}" for c in cols])


def partner_segment(rules: Mapping[str, tuple[str, Sequence[str], str | None]],
                    merchant: str = "merchant") -> Column:
    """Partner segment from the product and the originating merchant.

    ``rules`` maps product -> (segment, partner merchant spellings, segment for
    any other merchant). Matching is exact; a NULL merchant is not a partner.
    """
    cases = []
    for product, (segment, partners, other) in rules.items():
        is_product = F.col("product") == product
        if partners:
            cases.append((is_product & isin_or_false(merchant, partners), segment))
            cases.append((is_product, other))
        else:
            cases.append((is_product, segment))
    return first_true(cases)


def spend_target(df: DataFrame, tiers: Sequence[SpendTier], baseline: str, step: int = 100) -> DataFrame:
    """Add ``raw_target``, ``target`` (rounded up to ``step``) and ``offer``.

    A NULL baseline counts as 0; a tier with a flat target ignores the baseline.
    """
    a = F.coalesce(F.col(baseline), F.lit(0).cast(MONEY))
    raw_cases, offer_cases = [], []
    for t in tiers:
        is_tier = F.col("tier") == t.name
        if t.flat_target is not None:
            raw_cases.append((is_tier, dec(t.flat_target)))
        elif t.uplift is not None:
            raw_cases.append((is_tier, (a + dec(t.uplift)).cast(MONEY)))
        if t.offer is not None:
            offer_cases.append((is_tier, F.lit(t.offer)))
    raw = first_true(raw_cases).cast(MONEY)
    return df.withColumns({
        "raw_target": raw,
        "target": ceil_to_step(raw, step),
        "offer": first_true(offer_cases).cast("int"),
    })


def cap_target(df: DataFrame, cap: int = 6000, limit_col: str | None = "credit_limit_rounded",
               enforce_limit: bool = False) -> DataFrame:
    """Flag targets over the credit limit, or else over the cap; then cap.

    By default the limit is only flagged, as in the campaigns this reproduces;
    ``enforce_limit`` also lowers a target to the limit.
    """
    t = F.col("target")
    capv = dec(cap)
    cases = []
    if limit_col is not None:
        cases.append((t > F.col(limit_col), "over_limit"))
    cases.append((t > capv, "over_cap"))
    capped = F.when(t > capv, capv).otherwise(t)
    if enforce_limit and limit_col is not None:
        lim = F.col(limit_col).cast(MONEY)
        capped = F.when(capped > lim, lim).otherwise(capped)
    return df.withColumns({"cap_flag": first_true(cases), "capped_target": capped.cast(MONEY)})


def band(c: str | Column, bands: Sequence[tuple[str, float | None, bool, float | None, bool]]) -> Column:
    """Label a value with the first band that contains it, else NULL."""
    v = F.col(c) if isinstance(c, str) else c
    cases = []
    for label, lo, lo_inc, hi, hi_inc in bands:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (v >= dec(lo) if lo_inc else v > dec(lo))
        if hi is not None:
            cond = cond & (v <= dec(hi) if hi_inc else v < dec(hi))
        cases.append((cond, label))
    return first_true(cases)
