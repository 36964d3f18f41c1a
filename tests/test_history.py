"""Scores and statuses as of an earlier day: nothing that came later may show."""

from __future__ import annotations

import dataclasses
import datetime as dt
import os
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from reachwise import presets as P
from reachwise.plans import delivery, onboarding, propensity
from reachwise.sources.tables import Tables
from tests.conftest import data_dir, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_backfill_equals_a_run_on_that_day(spark, tmp_path, folder):
    root, out = os.path.join(data_dir(), folder), tmp_path / "exports"
    other = out / "onboarding_status_20240201"
    other.mkdir(parents=True)
    (other / "kept").write_text("x")
    got = delivery.onboarding_backfill(spark, root, str(out))
    t = Tables(spark, root)
    for day in delivery.MISSED_DATES:
        until = lambda c: F.to_date(c) <= F.lit(day)
        late = F.col("activated_at").isNotNull() & ~until("activated_at")
        then = SimpleNamespace(
            card_accounts=t.card_accounts.where(until("opened_at")).withColumn(
                "card_activated", F.when(late, 0).otherwise(F.col("card_activated"))),
            card_txns=t.card_txns.where(until("posted_at")),
            wallet_enrolments=t.wallet_enrolments.where(F.col("enrolled_at").isNull() | until("enrolled_at")),
            account_profile=t.account_profile)
        preset = dataclasses.replace(P.ONBOARDING, as_of=day)
        want = onboarding.build_status(onboarding.OnboardingInputs(then, preset)).drop("in_programme")
        rows = got.where(F.col("run_date") == F.lit(day)).drop("run_date")
        assert rows.columns == want.columns and rows.count() == want.count()
        assert rows.exceptAll(want).count() == 0
        assert spark.read.option("header", True).csv(str(out / f"onboarding_status_{day:%Y%m%d}")).count() == want.count()
    assert sorted(p.name for p in other.iterdir()) == ["kept"]


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_propensity_beats_the_last_quarters_shares(spark, folder):
    root = os.path.join(data_dir(), folder)
    scores = {r.account_id: r for r in propensity.propensity_scores(spark, root).collect()}
    spent = duck(root).execute("""
        SELECT a.account_id, coalesce(sum(amount) FILTER (txn_date BETWEEN '2023-04-01' AND '2023-06-30'), 0)::DOUBLE,
               coalesce(sum(amount) FILTER (txn_date BETWEEN '2023-07-01' AND '2023-09-30'), 0)::DOUBLE,
               coalesce(sum(amount) FILTER (txn_date BETWEEN '2023-10-01' AND '2023-12-31'), 0)::DOUBLE
        FROM account_profile a LEFT JOIN (SELECT DISTINCT txn_id, account_id, txn_date, amount FROM card_txns
                                          WHERE txn_type = 'SCH' AND amount > 0) t USING (account_id)
        GROUP BY 1""").fetchall()
    kind = lambda a, b: "inactive" if not b else "over" if (b - a) / 3 > 500 else "under" if b > a else "less"
    before = [kind(a, b) for _, a, b, _ in spent]
    shares = {c: before.count(c) / len(before) for c in propensity.CLASSES}
    ours = plain = 0.0
    for account, _, b, c in spent:
        for name in propensity.CLASSES:
            happened = kind(b, c) == name
            ours += (scores[account][f"p_{name}"] - happened) ** 2
            plain += (shares[name] - happened) ** 2
    assert len(scores) == len(spent) and ours <= 0.95 * plain
    assert all(abs(sum(r[f"p_{c}"] for c in propensity.CLASSES) - 1) < 1e-9 for r in scores.values())


def test_propensity_reads_the_two_quarters_once_per_copy(spark):
    day = dt.date(2023, 9, 30)
    accounts = spark.createDataFrame([("a", "A"), ("b", "B")], "account_id string, product string")
    rows = [(1, "a", "2023-06-30", "SCH", "90"), (1, "a", "2023-06-30", "SCH", "90"), (2, "a", "2023-07-01", "SCH", "1600"),
            (3, "a", "2023-10-01", "SCH", "7"), (4, "a", "2023-03-31", "SCH", "7"), (5, "b", "2023-08-01", "RF", "7"),
            (6, "b", "2023-08-01", "SCH", "-7")]
    txns = spark.createDataFrame(rows, "txn_id long, account_id string, txn_date string, txn_type string, amount string").withColumns(
        {"txn_date": F.to_date("txn_date"), "amount": F.col("amount").cast("decimal(18,2)"), "posted_at": F.to_timestamp("txn_date")})
    got = {r.account_id: (float(r.earlier), float(r.later)) for r in propensity.two_quarters(accounts, txns, day).collect()}
    assert got == {"a": (90, 1600), "b": (0, 0)}
    assert propensity.class_shares(propensity.two_quarters(accounts.limit(0), txns, day)) == [[0.25] * 4] * 5


def test_milestones_from_stored_status_rows(spark):
    root, preset = os.path.join(data_dir(), "odd"), delivery.onboarding_on(dt.date(2023, 12, 31))
    status = onboarding.onboarding_status_rows(spark, root, preset)
    read = onboarding.onboarding_milestones_rows(spark, root, preset, status)
    built = onboarding.onboarding_milestones_rows(spark, root, preset)
    assert read.schema == built.schema and read.count() == built.count() > 0
    assert read.exceptAll(built).count() == 0
    stored = delivery.onboarding_milestones(spark, root, dt.date(2023, 12, 31))
    assert stored.schema.names == built.schema.names and stored.exceptAll(built).count() == 0
    assert spark.table("onboarding_status").exceptAll(status).count() == 0
