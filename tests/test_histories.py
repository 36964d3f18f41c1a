"""Attribution, changes, periods, survival, paths, reach, drift and spellings."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from reachwise.plans import attribution, drift, histories, histories_sql, journeys, merchants, onboarding, onboarding_sql
from reachwise.sources.tables import Tables
from tests.conftest import assert_same, data_dir, duck

CASES = {
    "purchase_attribution": (attribution.purchase_attribution, attribution.PURCHASE_ATTRIBUTION_SQL),
    "onboarding_status_periods": (histories.onboarding_status_periods, histories_sql.ONBOARDING_STATUS_PERIODS_SQL),
    "milestone_survival": (histories.milestone_survival, histories_sql.MILESTONE_SURVIVAL_SQL),
    "journey_paths": (journeys.journey_paths, onboarding_sql.JOURNEY_PATHS_SQL),
    "profile_drift": (drift.profile_drift, drift.PROFILE_DRIFT_SQL),
    "merchant_groups": (merchants.merchant_groups, merchants.MERCHANT_GROUPS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, folder):
    root = os.path.join(data_dir(), folder)
    query, sql = CASES[name]
    assert_same(query(spark, root), duck(root), sql)


def test_last_opening_counts_up_to_its_limit(spark):
    day = lambda n, hour=9: dt.datetime(2023, 5, n, hour)
    openings = [("a", 2, day(1)), ("a", 2, day(1)), ("a", 9, day(3)), ("a", 7, day(3)), ("a", 5, day(3, 8)), ("b", 1, day(30)), (None, 1, day(2)), ("a", 1, None)]
    opened = spark.createDataFrame(openings, "account_id string, campaign_id long, opened_at timestamp_ntz")
    bought = [(n, a, dt.date(2023, 5, d)) for n, (a, d) in enumerate([("a", 1), ("a", 2), ("a", 3), ("a", 17), ("a", 18), ("b", 29), ("c", 2)])]
    got = attribution.credit_last_opening(spark.createDataFrame(bought, "txn_id int, account_id string, txn_date date"), opened)
    assert {r.txn_id: (r.campaign_id, r.days_since_open) for r in got.collect()} == {
        0: (2, 0), 1: (2, 1), 2: (7, 0), 3: (7, 14), 4: (None, None), 5: (None, None), 6: (None, None)}


def test_periods_hold_the_status_of_any_day(spark):
    t = Tables(spark, os.path.join(data_dir(), "sf0.01"))
    periods = histories.build_status_periods(t)
    days = [dt.date(2023, 8, 20), dt.date(2023, 11, 5), dt.date(2024, 1, 31)]
    want = onboarding.build_status_history(t, days).select("run_date", *[c for c in periods.columns if not c.startswith("valid")])
    dated = periods.withColumn("run_date", F.explode(F.array(*map(F.lit, days)))).where("run_date between valid_from and valid_to")
    got = dated.select(want.columns)
    assert got.count() == want.count() > 100 and got.exceptAll(want).count() == 0


def test_changes_turn_the_old_version_into_the_new(spark, tmp_path):
    root, out = os.path.join(data_dir(), "sf0.01"), str(tmp_path)
    changes = histories.status_changes_export(spark, root, out_root=out)
    t = Tables(spark, root)
    old, new = (onboarding.build_status_history(t, [d]).drop("run_date") for d in (histories.LAST_RUN, histories.THIS_RUN))
    kept = old.join(changes, "account_id", "left_anti").select(old.columns)
    applied = kept.union(changes.where("change != 'removed'").select(old.columns)).drop("days_on_book")
    assert applied.exceptAll(new.drop("days_on_book")).count() == 0 and applied.count() == new.count()
    kinds = {r["change"]: r["count"] for r in changes.groupBy("change").count().collect()}
    assert kinds["added"] > 0 and kinds["changed"] > 0 and changes.count() < new.count()
    sent = spark.read.option("header", True).csv(f"{out}/onboarding_status_changes_20231231").count()
    again = histories.status_changes_export(spark, root, out_root=out)
    assert sent == changes.count() == again.count() and again.exceptAll(changes).count() == 0


def test_changes_between_small_versions(spark):
    table = lambda *rows: spark.createDataFrame(rows, "k string, a int, old string, day int")
    before, after = table(("same", None, "x", 1), ("gone", 1, "x", 1), ("new value", 1, "x", 1)), table(("same", None, "x", 2), ("new value", None, "x", 2), ("added", 1, "", 2))
    got = {(r.k, r.change, r.day) for r in histories.table_changes(before, after, "k", ["day"]).collect()}
    assert got == {("gone", "removed", 1), ("new value", "changed", 2), ("added", "added", 2)}
    assert histories.table_changes(after, after, "k").count() == 0
    assert {r.change for r in histories.table_changes(None, after, "k").collect()} == {"added"}


def test_survival_of_unfinished_cases(spark):
    rows = [("g", 1, True), ("g", 2, False), ("g", 3, True), ("g", 3, False), ("g", 5, True), ("all", 0, True), ("all", 4, True)]
    got = histories.survival(spark.createDataFrame(rows, "g string, day int, reached boolean"), ["g"]).collect()
    assert {(r.g, r.day): (r.at_risk, r.reached, round(r.share, 6)) for r in got} == {
        ("g", 1): (5, 1, 0.2), ("g", 3): (3, 1, round(1 - 0.8 * 2 / 3, 6)), ("g", 5): (1, 1, 1.0), ("all", 0): (2, 1, 0.5), ("all", 4): (1, 1, 1.0)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reach_is_close_to_exact_counts(spark, folder):
    root = os.path.join(data_dir(), folder)
    exact = duck(root).execute("""
        WITH sent AS (SELECT customer_id, campaign_id, strftime(captured_at, '%Y%m') AS m FROM message_events
                      WHERE event_kind = 'SENT' AND customer_id NOT LIKE '%TEST%'),
        both_kinds AS (SELECT * FROM sent UNION ALL SELECT customer_id, NULL, m FROM sent),
        months AS (SELECT unnest(['202308', '202309', '202310', '202311', '202312', '202401']) AS m)
        SELECT campaign_id, a.m, b.m, count(DISTINCT customer_id) FROM both_kinds s, months a, months b
        WHERE a.m <= b.m AND s.m BETWEEN a.m AND b.m GROUP BY ALL""").fetchall()
    got = {tuple(r)[:3]: r.customers for r in journeys.reach_sketches(spark, root).collect()}
    assert len(got) == len(exact) > 20
    assert all(abs(got[tuple(key)] - n) <= max(1, 0.03 * n) for *key, n in exact)


def test_reach_adds_up_over_deliveries(spark, tmp_path):
    events = Tables(spark, os.path.join(data_dir(), "sf0.001")).message_events
    for name, part in (("first", "event_id % 3 = 0"), ("second", "event_id % 3 > 0"), ("first", "event_id % 3 = 0")):
        journeys.store_reach(events.where(part), str(tmp_path / "parts"), name)
    journeys.store_reach(events, str(tmp_path / "whole"), "all")
    parts, whole = (journeys.reach(spark.read.parquet(str(tmp_path / p)), "campaign_id").collect() for p in ("parts", "whole"))
    assert sorted(parts) == sorted(whole) and len(whole) > 3


def test_a_shifted_column_drifts(spark):
    rows = [(m, 10 + n % 50 + (30 if m == "3" else 0), "x" if n % 2 or m == "2" else None) for m in "123" for n in range(200)]
    got = drift.delivery_distances(spark.createDataFrame(rows, "m string, amount int, kind string"), "m", ["amount"], ["kind"])
    assert {(r.delivery, r.column_name): round(r.distance, 6) for r in got.collect()} == {
        ("2", "amount"): 0, ("2", "kind"): 0.5, ("3", "amount"): 0.6, ("3", "kind"): 0.25}


def test_alike_names_match_all_pairs(spark):
    rng = random.Random(1)
    words = {"".join(rng.choice("ab c") for _ in range(rng.randint(0, 13))).strip() for _ in range(150)}
    words |= {w[:k] + "x" + w[k + 1 :] for w in words for k in (0, len(w) // 2)}
    names = spark.createDataFrame([(w,) for w in sorted(words)], "name string")
    both = names.crossJoin(names.select(F.col("name").alias("other"))).where("name != other")
    want = both.where("levenshtein(name, other) <= floor(greatest(length(name), length(other)) / 4)")
    pairs = lambda df: {tuple(sorted(r)) for r in df.select("name", "other").collect()}
    assert pairs(merchants.alike_names(names)) == pairs(want)
