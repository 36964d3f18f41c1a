"""Hand-built edge cases for the operators, and properties of the random draws.

Every input here is made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from reachwise import presets as P
from reachwise.plans import checks
from reachwise.operators import audit, eligibility as elig, engagement as eng
from reachwise.operators import experiments as exp, offers, onboarding as ob, spend
from reachwise.plans import audiences, onboarding as onboarding_plan
from reachwise.sources.schemas import TABLES
from tests.conftest import data_dir

D = Decimal


def make(spark, table, rows):
    schema = TABLES[table]
    full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(full, schema)


def write_tables(spark, root, tables):
    for name, rows in tables.items():
        make(spark, name, rows).write.mode("overwrite").parquet(os.path.join(root, f"{name}.parquet"))
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if not os.path.exists(path):
            make(spark, name, []).write.mode("overwrite").parquet(path)


def profile_row(i, **kw):
    row = dict(account_id=f"{i:016d}", product="A", product_variant="STD", active_flag=1,
               first_name="Ann", email="a@example.invalid", credit_limit=D("5000.00"),
               balance=D("100.00"), marketable="Y", digital_optin="I", regulatory_optin="I",
               spam_optin="I", email_optin="I")
    row.update(kw)
    return row


def test_flags_headroom_and_first_rule_only(spark):
    rows = [profile_row(1, balance=D("4700.00")),            # headroom 300.00: excluded
            profile_row(2, balance=D("4699.99")),            # headroom 300.01: kept
            profile_row(3, active_flag=0, marketable="N"),   # fails two rules
            profile_row(4, marketable=None),                  # unknown with digital I: passes
            profile_row(5, marketable=None, digital_optin="O"),
            profile_row(6, marketable="y")]                   # lower case is not 'Y'
    df = elig.waterfall_reason(elig.exclusion_flags(make(spark, "account_profile", rows)),
                               P.SEASONAL.rules)
    got = {r.account_id[-1]: r.reason for r in df.collect()}
    assert got == {"1": "low_headroom", "2": "passed", "3": "inactive", "4": "passed",
                   "5": "not_marketable", "6": "not_marketable"}


def test_waterfall_report_sums_and_zero_steps(spark):
    rows = [profile_row(i) for i in range(5)] + [profile_row(9, active_flag=-1)]
    df = elig.waterfall_reason(elig.exclusion_flags(make(spark, "account_profile", rows)),
                               P.SEASONAL.rules)
    rep = elig.waterfall_report(df, P.SEASONAL.rules).orderBy("step").collect()
    assert [r.reason for r in rep] == [*P.SEASONAL.rules, "passed"]
    assert [r.accounts for r in rep] == [1, 0, 0, 0, 0, 5]
    assert rep[-1].remaining == 5 and all(r.total == 6 for r in rep)
    assert [r.running_total for r in rep] == [1, 1, 1, 1, 1, 6]


def txn(i, acct, date, typ="SCH", amount="10.00", unit=330, intl=1, **kw):
    row = dict(txn_id=i, account_id=f"{acct:016d}", txn_date=dt.date.fromisoformat(date),
               posted_at=dt.datetime.fromisoformat(date + "T12:00:00"), txn_type=typ,
               amount=D(amount), business_unit=unit, international=intl)
    row.update(kw)
    return row


def test_transactor_refund_counts_and_interest_does_not(spark):
    accounts = spark.createDataFrame([(f"{i:016d}",) for i in (1, 2, 3)], "account_id string")
    txns = make(spark, "card_txns", [
        txn(1, 1, "2023-05-01", amount="-20.00"),          # scheme refund still counts
        txn(2, 2, "2023-05-01", typ="INTEREST"),
        txn(3, 3, "2023-05-01", typ="sch"),                # lower case is another type
    ])
    got = {r.account_id[-1]: r.non_transactor for r in elig.transactor_flag(
        accounts, txns, P.RATE.transactor_window, ("SCH",), (330,)).collect()}
    assert got == {"1": 0, "2": 1, "3": 1}


def test_active_month_average_and_quarter_mean(spark):
    txns = make(spark, "card_txns", [
        txn(1, 1, "2022-04-03", amount="100.00"), txn(2, 1, "2022-04-20", amount="200.00"),
        txn(3, 1, "2022-06-10", amount="300.00"), txn(3, 1, "2022-06-10", amount="300.00"),
    ])
    purchases = spend.scheme_purchases(txns, P.TRAVEL_SPEND_WINDOW, (330,))
    avg = spend.active_month_average(purchases, ["account_id"]).first()
    assert (avg.spend, avg.txns, avg.active_months, avg.avg_monthly) == (D("600.00"), 3, 2, D("300.00"))
    per = spend.period_average_spend(purchases, P.TRAVEL_QUARTERS).first()
    assert (per.q1, per.q2, per.quarter_mean, per.intl_avg) == (D("300.00"), D("0.00"), D("75.00"),
                                                               D("300.00"))


def test_travel_tier_gap_and_seasonal_targets(spark):
    df = spark.createDataFrame([(D("1000.00"),), (D("1001.00"),), (D("1001.01"),), (None,)],
                               "quarter_mean decimal(18,2)")
    df = df.withColumns({c: F.lit(None).cast("decimal(4,2)") for c in spend.SCORE_COLUMNS})
    tiers = [r.tier for r in offers.assign_tier(df, P.TRAVEL.tiers, "quarter_mean").collect()]
    assert tiers == [None, None, "2.TRAVEL_MID", "4.TRAVEL_NONE"]

    base = spark.createDataFrame([(D("600.00"),), (D("600.01"),), (None,)], "avg_monthly decimal(18,2)")
    base = base.withColumn("tier", F.lit("3.SPEND_LESS"))
    got = [r.target for r in offers.spend_target(base, P.SEASONAL.tiers, "avg_monthly").collect()]
    assert got == [D("1100.00"), D("1200.00"), D("500.00")]


def test_cap_and_band(spark):
    df = spark.createDataFrame([(D("5000.00"), D("4000")), (D("7000.00"), D("9000")),
                                (D("2000.00"), D("9000"))],
                               "target decimal(18,2), credit_limit_rounded decimal(18,0)")
    out = offers.cap_target(df).withColumn("band", offers.band("capped_target", P.TARGET_BANDS)).collect()
    assert [(r.capped_target, r.cap_flag) for r in out] == [
        (D("5000.00"), "over_limit"), (D("6000.00"), "over_cap"), (D("2000.00"), None)]
    assert out[2].band == "$2001-$3000"


def test_holdout_quota_per_stratum(spark):
    rows = [(f"s9-{i}", "a") for i in range(9)] + [(f"s10-{i}", "b") for i in range(10)] \
        + [(f"s19-{i}", "c") for i in range(19)] + [(f"n-{i}", None) for i in range(29)]
    df = spark.createDataFrame(rows, "account_id string, tier string")
    held = exp.stratified_holdout(df, ["account_id"], ["tier"], "0.1", "t:salt")
    got = {(r.tier): r.n for r in held.where(F.col("control_group") == "Y")
           .groupBy("tier").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert got == {"b": 1, "c": 1, None: 2}  # floor(0.1 * 29) is 2 in decimal


def test_draw_matches_plain_window_with_a_hot_stratum(spark):
    from pyspark.sql import Window

    rows = [(f"k{i}", "hot" if i % 3 else None if i % 7 == 0 else f"s{i % 7}") for i in range(3000)]
    df = spark.createDataFrame(rows, "account_id string, tier string").repartition(7)
    plain = df.withColumn("_h", exp.salted_hash("salt-x", "account_id")).withColumns({
        "_rank": F.row_number().over(Window.partitionBy("tier").orderBy("_h", "account_id")),
        "_n": F.count("*").over(Window.partitionBy("tier"))})
    for share, bits in (("0.1", 4), ("0.5", 10), ("0", 10), ("1", 2)):
        want = {r.account_id for r in plain.where(F.col("_rank") <= F.floor(F.lit(float(share)) * F.col("_n"))).collect()}
        got = exp.draw(df, ["account_id"], ["tier"], share, "salt-x", "chosen", buckets_log2=bits).collect()
        assert len(got) == 3000 and {r.account_id for r in got if r.chosen} == want


def test_second_seed_exists_when_two_rows_share_a_key(spark):
    df = spark.createDataFrame([("c1", "t", "N", 100), ("c1", "t", "N", 200), ("c2", "u", "N", 100)],
                               "customer_id string, tier string, control_group string, target int")
    seeds = exp.spend_and_get_seeds(df, ["tier"], ["customer_id"], ("a", "b", "c"))
    assert [r.tier for r in seeds.where("scenario = 2").collect()] == ["t"]


def test_salts_are_independent_and_nested_split_shares(spark):
    df = spark.createDataFrame([(f"a{i}",) for i in range(100)], "account_id string")
    arms = exp.nested_split(df, ["account_id"], [], P.RATE.arms, "0.5", "s1", "0.5", "s2")
    counts = {r.arm: r.n for r in arms.groupBy("arm").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert counts["LOW_RATE"] == 50 and counts["IFP_3M"] + counts["IFP_6M"] == 50
    exact = exp.nested_split(df, ["account_id"], [], P.RATE.arms, "0.5", "s1", "0.5", "s2",
                             rank_within_parent=True)
    counts = {r.arm: r.n for r in exact.groupBy("arm").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert counts == {"LOW_RATE": 50, "IFP_3M": 25, "IFP_6M": 25}
    a = {r.account_id for r in exp.stratified_holdout(df, ["account_id"], [], "0.5", "x").where(
        "control_group = 'Y'").collect()}
    b = {r.account_id for r in exp.stratified_holdout(df, ["account_id"], [], "0.5", "y").where(
        "control_group = 'Y'").collect()}
    assert len(a) == len(b) == 50 and a != b


def test_hash_holdout_is_stable_as_cohort_grows(spark):
    small = spark.createDataFrame([(f"{i:016d}",) for i in range(50)], "account_id string")
    big = spark.createDataFrame([(f"{i:016d}",) for i in range(5000)], "account_id string")
    flag = exp.hash_holdout("account_id")
    s = {r.account_id: r.c for r in small.select("account_id", flag.alias("c")).collect()}
    b = {r.account_id: r.c for r in big.repartition(5).select("account_id", flag.alias("c")).collect()}
    assert all(b[k] == v for k, v in s.items())
    share = sum(v == "Y" for v in b.values()) / len(b)
    assert 0.085 <= share <= 0.115


def test_seed_scenarios_for_a_single_treatment_row(spark):
    rows = [("c1", "A", "STD", "SCH", "1", "N", D("1000.00")),
            ("c2", "A", "STD", "SCH", "1", "Y", D("900.00"))]
    df = spark.createDataFrame(rows, "customer_id string, product string, product_variant string, "
                                     "segment string, tier string, control_group string, "
                                     "target decimal(18,2)")
    seeds = exp.spend_and_get_seeds(df, P.SEASONAL.seed_groups, ["customer_id"], ("a", "b", "c"))
    got = sorted((r.scenario, r.source_id, r.offer_activated, r.spend_qualified) for r in seeds.collect())
    assert got == [(1, "c1", "Y", "N"), (1, "c2", "N", "N"), (3, "c1", "N", "Y"), (4, "c1", "N", "N")]
    keyed = exp.append_seeds(seeds, audiences.SEED_ORDER).collect()
    assert sorted(r.customer_id for r in keyed) == [f"TEST_A_SEED_{n}" for n in (1, 2, 3, 4)]


def test_stamp_rejects_end_before_start(spark):
    bad = P.CampaignMeta(1, dt.date(2024, 2, 26), dt.date(2023, 3, 25), dt.date(2023, 2, 27))
    df = spark.createDataFrame([("x",)], "account_id string")
    with pytest.raises(ValueError):
        exp.stamp_campaign(df, bad)


def test_engagement_window_and_silent_controls(spark):
    attrs = make(spark, "campaign_attributes", [
        dict(customer_id="quiet_control", campaign_id=5001, control_group="Y", segment="s",
             campaign_start=dt.date(2023, 11, 1), campaign_end=dt.date(2023, 11, 30)),
        dict(customer_id="quiet_treat", campaign_id=5001, control_group="N", segment="s",
             campaign_start=dt.date(2023, 11, 1), campaign_end=dt.date(2023, 11, 30)),
        dict(customer_id="late_control", campaign_id=5001, control_group="Y", segment="s",
             campaign_start=dt.date(2023, 11, 1), campaign_end=dt.date(2023, 11, 30)),
        dict(customer_id="TEST_A_SEED_1", campaign_id=5001, control_group="Y", segment="s",
             campaign_start=dt.date(2023, 11, 1), campaign_end=dt.date(2023, 11, 30)),
    ])
    events = spark.createDataFrame(
        [("late_control", 5001, "n", "t", "g", "1. email sent", dt.date(2023, 12, 5))],
        "customer_id string, campaign_id bigint, campaign_name string, campaign_type string, "
        "campaign_group string, stage string, event_date date")
    got = [r.customer_id for r in eng.attribute_engagement(attrs, events, (5001,)).collect()]
    assert got == ["quiet_control"]


def test_funnel_cut_after_minimum_and_click_stages(spark, tmp_path):
    ts = dt.datetime.fromisoformat
    write_tables(spark, str(tmp_path), {
        "campaign_launches": [dict(campaign_id=8001, campaign_name="OB_W23_Day7_Get the app_EDM",
                                   strategy="Onboarding Journey", program="Welcome23", status="C",
                                   launch_type="S")],
        "message_events": [
            dict(event_id=1, customer_id="c1", campaign_id=8001, event_kind="OPEN",
                 captured_at=ts("2023-08-01T10:00:00"), loaded_at=ts("2023-08-01T11:00:00")),
            dict(event_id=2, customer_id="c1", campaign_id=8001, event_kind="OPEN",
                 captured_at=ts("2023-08-20T10:00:00"), loaded_at=ts("2023-08-20T11:00:00")),
            dict(event_id=3, customer_id="c1", campaign_id=8001, event_kind="CLICK",
                 captured_at=ts("2023-08-21T10:00:00"), loaded_at=ts("2023-08-21T11:00:00"),
                 offer_name="Get-the-app banner"),
            dict(event_id=4, customer_id="QA_TEST_9", campaign_id=8001, event_kind="SENT",
                 captured_at=ts("2023-08-21T10:00:00"), loaded_at=ts("2023-08-21T11:00:00")),
        ],
    })
    rows = onboarding_plan.onboarding_funnel_rows(spark, str(tmp_path)).collect()
    assert sorted(r.stage for r in rows) == ["30. click", "31. get the app"]
    assert {r.campaign_group for r in rows} == {"Day7_Get the app EDM"}


def test_totals_count_refunds_and_merchant_channel(spark):
    cohort = spark.createDataFrame([("0000000000000001", None, "Phone")],
                                   "account_id string, merchant string, application_channel string")
    norm = ob.normalize_merchant(cohort, P.ONBOARDING).first()
    assert (norm.originating_merchant, norm.application_channel) == (None, "Internet")
    txns = make(spark, "card_txns", [txn(1, 1, "2023-09-01", amount="10.00"),
                                     txn(2, 1, "2023-09-02", amount="-4.00"),
                                     txn(2, 1, "2023-09-02", amount="-4.00")])
    act = ob.txn_totals(txns).first()
    assert (act.sch_amount, act.sch_count, act.rf_amount, act.rf_count) == (D("6.00"), 2, None, None)


def test_duplicates_and_dense_crosstab(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (1, "a"), (2, "b")], "txn_id long, v string")
    dup = audit.duplicate_rows(df, ["txn_id"]).collect()
    assert len(dup) == 3 and {r.dupe_count for r in dup} == {3}
    ct = spark.createDataFrame([("A", "Y"), ("A", "y"), ("B", "Y"), (None, "Y"), ("B", None)],
                               "product string, marketable string")
    got = sorted(tuple(r) for r in audit.crosstab(ct, "product", "marketable").collect())
    assert got == [("A", "Y", 1), ("A", "y", 1), ("B", "Y", 1), ("B", "y", 0)]
    lone = spark.createDataFrame([("A", "Y", 1), ("B", None, 2), (None, "N", 1)], "a string, b string, c int")
    cells = {tuple(r) for r in audit.crosstab(lone, "a", "b", "c").collect()}
    assert len(cells) == 8 and [c for c in cells if c[3]] == [("A", "Y", 1, 1)]


def test_audience_checks_report_a_broken_audience(spark):
    columns = "customer_id string, tier string, target int, control_group string, offer_activated string, spend_qualified string"
    real = [(f"c{i}", "t", 100, "Y" if i == 0 else "N", "", "") for i in range(10)]
    seeds = [("TEST_1", "t", 100, "N", "Y", "N"), ("TEST_2", "t", 100, "Y", "N", "N"), ("TEST_3", "t", 100, "N", "Y", "Y"),
             ("TEST_4", "t", 100, "N", "N", "Y"), ("TEST_5", "t", 100, "N", "N", "N")]
    waterfall = spark.createDataFrame([("passed", 10, 10)], "step string, accounts long, total long")

    def failed(rows, steps=waterfall):
        found = audit.audience_checks(
            spark.createDataFrame(rows, columns), steps, keys=["customer_id"], stratum="tier", fraction="0.1",
            required=["tier"], seed_groups=["tier"], expected_seeds=checks.SPEND_AND_GET_SEEDS)
        return {r.check for r in found.collect() if not r.passed}

    assert failed(real + seeds) == set()
    assert failed(real) == failed(real + seeds[:4]) == {"seed_coverage"}
    assert "duplicate_keys" in failed([*real, real[3], *seeds])
    assert "unassigned" in failed([("c0", None, 100, "Y", "", ""), *real[1:], *seeds])
    assert "target_range" in failed([("c0", "t", 150, "Y", "", ""), *real[1:], *seeds])
    assert "control_share" in failed([("c0", "t", 100, "N", "", ""), *real[1:], *seeds])
    short = spark.createDataFrame([("passed", 9, 10)], "step string, accounts long, total long")
    assert failed(real + seeds, short) == {"waterfall_sum"}


def test_options_null_excludes_and_excluded_types(spark):
    rows = [profile_row(1, marketable=None), profile_row(2)]
    strict = elig.exclusion_flags(make(spark, "account_profile", rows), null_excludes=("not_marketable",))
    assert {r.account_id[-1]: r.not_marketable for r in strict.collect()} == {"1": 1, "2": 0}
    accounts = spark.createDataFrame([(f"{i:016d}",) for i in (1, 2)], "account_id string")
    txns = make(spark, "card_txns", [txn(1, 1, "2023-05-01"), txn(2, 1, "2023-06-01", typ="INTEREST"),
                                     txn(3, 2, "2023-05-01")])
    got = {r.account_id[-1]: r.non_transactor for r in elig.transactor_flag(
        accounts, txns, P.RATE.transactor_window, ("SCH",), (330,), exclude_types=("INTEREST",)).collect()}
    assert got == {"1": 1, "2": 0}


def test_options_positive_only_and_separate_feeds(spark):
    txns = make(spark, "card_txns", [txn(1, 1, "2023-09-01", amount="10.00"),
                                     txn(2, 1, "2023-09-02", amount="-4.00")])
    act = ob.txn_totals(txns, positive_only=True).first()
    assert (act.sch_amount, act.sch_count) == (D("6.00"), 1)
    ts = dt.datetime(2023, 9, 1, 8, 0)
    wallets = make(spark, "wallet_enrolments", [
        dict(account_id="0000000000000001", feed="A", wallet_type="TapPhone", active="Y", enrolled_at=ts),
        dict(account_id="0000000000000001", feed="B", wallet_type="KioskPay", active="Y", enrolled_at=ts)])
    assert ob.wallet_activity(wallets, P.ONBOARDING).count() == 1
    assert ob.wallet_activity(wallets, P.ONBOARDING, merge_feeds=False).count() == 2


def test_sql_form_of_score_selection_matches(spark):
    scores = spark.read.parquet(os.path.join(data_dir(), "odd", "model_scores.parquet"))
    a = spend.combine_scores(scores, "2022Nov", ("A", "B", "C"))
    b = spend.combine_scores_sql(scores, "2022Nov", ("A", "B", "C"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
