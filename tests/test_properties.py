"""Properties of the exact random draws on generated inputs."""

from __future__ import annotations

from decimal import Decimal
import math

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from reachwise.operators import experiments as exp

SIZES = st.lists(st.integers(min_value=0, max_value=60), min_size=1, max_size=5)
FRACTIONS = st.sampled_from(["0.1", "0.29", "0.4", "0.5", "0.33"])


@settings(max_examples=8, deadline=None)
@given(sizes=SIZES, fraction=FRACTIONS, salt=st.text(min_size=1, max_size=8))
def test_holdout_is_exact_and_reproducible(spark, sizes, fraction, salt):
    rows = [(f"k{s}-{i}", f"s{s}") for s, n in enumerate(sizes) for i in range(n)]
    if not rows:
        return
    df = spark.createDataFrame(rows, "account_id string, tier string")
    held = exp.stratified_holdout(df, ["account_id"], ["tier"], fraction, salt)
    counts = {r.tier: (r.n, r.y) for r in held.groupBy("tier").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("control_group") == "Y").alias("y")).collect()}
    for tier, (n, y) in counts.items():
        assert y == math.floor(Decimal(fraction) * n)
    again = exp.stratified_holdout(df.repartition(3), ["account_id"], ["tier"], fraction, salt)
    a = sorted(tuple(r) for r in held.collect())
    b = sorted(tuple(r) for r in again.collect())
    assert a == b
    assert held.count() == len(rows)


PROFILE = st.fixed_dictionaries({
    "active_flag": st.sampled_from([None, -1, 0, 1]),
    "marketable": st.sampled_from([None, "Y", "N", "y"]),
    "digital_optin": st.sampled_from([None, "I", "O"]),
    "first_name": st.sampled_from([None, "", "Ann"]),
    "email": st.sampled_from([None, "a@example.invalid"]),
    "spam_optin": st.sampled_from([None, "I", "O"]),
    "regulatory_optin": st.sampled_from([None, "I", "O"]),
    "headroom": st.sampled_from(["299.99", "300.00", "300.01", "5000.00"]),
})


def python_reason(r):
    """The first rule that excludes the row under SQL three-valued logic."""
    def true(x):
        return x is True

    def ne(a, b):
        return None if a is None else a != b

    def or3(a, b):
        if true(a) or true(b):
            return True
        return None if a is None or b is None else False

    rules = [
        ("inactive", None if r["active_flag"] is None else r["active_flag"] <= 0),
        ("not_marketable", or3(ne(r["marketable"], "Y"), ne(r["digital_optin"], "I"))),
        ("missing_contact", r["first_name"] is None or r["email"] is None),
        ("consent_gap", None if r["spam_optin"] is None else
         (r["spam_optin"] == "I" and r["regulatory_optin"] is None)),
        ("low_headroom", Decimal(r["headroom"]) <= Decimal("300")),
    ]
    for name, value in rules:
        if true(value):
            return name
    return "passed"


@settings(max_examples=6, deadline=None)
@given(rows=st.lists(PROFILE, min_size=1, max_size=40))
def test_waterfall_matches_python(spark, rows):
    from reachwise import presets as P
    from reachwise.operators import eligibility as elig
    from reachwise.sources.schemas import ACCOUNT_PROFILE

    data = []
    for i, r in enumerate(rows):
        full = {f.name: None for f in ACCOUNT_PROFILE.fields}
        full.update({k: v for k, v in r.items() if k != "headroom"})
        full.update(account_id=f"{i:016d}", product="A", credit_limit=Decimal("5000.00"),
                    balance=Decimal("5000.00") - Decimal(r["headroom"]))
        data.append(tuple(full[f.name] for f in ACCOUNT_PROFILE.fields))
    df = spark.createDataFrame(data, ACCOUNT_PROFILE)
    flagged = elig.waterfall_reason(elig.exclusion_flags(df), P.SEASONAL.rules)
    got = {r.account_id: r.reason for r in flagged.collect()}
    want = {f"{i:016d}": python_reason(r) for i, r in enumerate(rows)}
    assert got == want
    report = {r.reason: r.accounts for r in elig.waterfall_report(flagged, P.SEASONAL.rules).collect()}
    for reason in [*P.SEASONAL.rules, "passed"]:
        assert report[reason] == sum(1 for v in want.values() if v == reason)
