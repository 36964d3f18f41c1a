"""Queries without reference SQL, checked against plain-Python versions.

The audience rows are collected at the smallest scale and the seeds, cross-tabs
and shares are recomputed in Python, including the salted md5 draws.
"""

from __future__ import annotations

import collections
import hashlib
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from reachwise import presets as P
from reachwise.plans import audiences, checks
from reachwise.sources.tables import Tables
from tests.conftest import data_dir


def draw(salt: str, *keys) -> int:
    text = "|".join("" if k is None else str(k) for k in keys)
    return int(hashlib.md5(f"{salt}:{text}".encode()).hexdigest()[:15], 16)


@pytest.fixture(scope="module")
def root():
    return os.path.join(data_dir(), "sf0.001")


@pytest.fixture(scope="module")
def seasonal_real(spark, root):
    return [r.asDict() for r in audiences.build_seasonal_real(Tables(spark, root)).collect()]


def test_seasonal_seeds_match_python(spark, root, seasonal_real):
    groups = P.SEASONAL.seed_groups
    s2, s3, s4 = P.SEASONAL.seed_salts
    by_group = collections.defaultdict(list)
    for r in seasonal_real:
        by_group[tuple(r[g] for g in groups)].append(r)
    want = set()
    for g, rows in by_group.items():
        for cg in ("N", "Y"):
            part = [r for r in rows if r["control_group"] == cg]
            if part:
                top = max(part, key=lambda r: (r["target"], draw(f"{s2}:tie", r["customer_id"],
                                                                   r["business_unit"])))
                want.add((1, top["customer_id"], top["business_unit"], g, cg))
        treat = sorted((r for r in rows if r["control_group"] == "N"),
                       key=lambda r: (draw(s2, r["customer_id"], r["business_unit"]),
                                      r["customer_id"], r["business_unit"] or 0))
        if len(treat) >= 2:
            want.add((2, treat[1]["customer_id"], treat[1]["business_unit"], g, "N"))
        for n, salt in ((3, s3), (4, s4)):
            if treat:
                pick = min(treat, key=lambda r: draw(salt, r["customer_id"], r["business_unit"]))
                want.add((n, pick["customer_id"], pick["business_unit"], g, "N"))
    seeds = audiences.build_seasonal_seeds(audiences.build_seasonal_real(Tables(spark, root)))
    got = {(r.scenario, r.source_id, r.business_unit, tuple(r[g] for g in groups), r.control_group)
           for r in seeds.collect()}
    assert got == want


def test_tier_control_crosstab_matches_python(spark, root, seasonal_real):
    counts = collections.Counter((r["tier"], r["control_group"]) for r in seasonal_real)
    tiers = {r["tier"] for r in seasonal_real}
    flags = {r["control_group"] for r in seasonal_real}
    want = {(t, c, counts.get((t, c), 0)) for t in tiers for c in flags}
    got = {tuple(r) for r in checks.tier_control_crosstab(spark, root).collect()}
    assert got == want


def test_target_band_frequency_shares(spark, root):
    rows = checks.target_band_frequency(spark, root).collect()
    per_product = collections.defaultdict(float)
    for r in rows:
        per_product[r.product] += r.share
        assert r.rows_text == f"{r.rows:,}"
    assert all(abs(v - 1.0) < 1e-9 for v in per_product.values())


def test_rate_arm_balance_matches_python(spark, root):
    real = audiences.build_rate_real(Tables(spark, root)).collect()
    counts = collections.Counter((r.arm, r.control_group) for r in real)
    got = {(r.arm, r.control_group): r.rows for r in checks.rate_arm_balance(spark, root).collect()}
    assert got == {(a, c): counts.get((a, c), 0) for a in P.RATE.arms for c in ("N", "Y")}
    n = len(real)
    assert got[("LOW_RATE", "N")] + got[("LOW_RATE", "Y")] == int(Decimal("0.5") * n // 1)


def test_consent_reach_matches_python(spark, root):
    t = Tables(spark, root)
    audience = audiences.build_travel_audience(t).where(F.col("control_group") == "N").collect()
    consent = {r.account_id: (r.spam_optin, r.regulatory_optin) for r in t.account_profile.collect()}
    want = collections.Counter(consent.get(r.customer_id, (None, None)) for r in audience)
    got = {(r.spam_optin, r.regulatory_optin): r.rows for r in checks.consent_reach(spark, root).collect()}
    assert got == dict(want)
