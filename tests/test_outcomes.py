"""Outcome, reconciliation, source-test and definition-driven jobs."""

from __future__ import annotations

import dataclasses
import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from reachwise.plans import campaigns, checks, delivery, onboarding, outcomes, outcomes_sql, reports
from reachwise.sources.tables import Tables
from tests.conftest import data_dir, duck, rows_of_spark, rows_of_sql

ROOTS = ("sf0.001", "odd")


@pytest.mark.parametrize("name", ROOTS)
@pytest.mark.parametrize("job, sql", [
    (lambda s, r: outcomes.build_outcomes(Tables(s, r)), outcomes_sql.CAMPAIGN_OUTCOMES_SQL),
    (outcomes.delivery_reconciliation, outcomes_sql.DELIVERY_RECONCILIATION_SQL),
    (checks.source_tests, outcomes_sql.SOURCE_TESTS_SQL)])
def test_jobs_match_reference_sql(spark, name, job, sql):
    root = os.path.join(data_dir(), name)
    assert rows_of_spark(job(spark, root)) == rows_of_sql(duck(root), sql)


def test_leaks_add_up_to_the_reports_check(spark):
    root = os.path.join(data_dir(), "sf0.001")
    leaks = outcomes.seed_leak_by_campaign(spark, root).groupBy("report").agg(
        F.sum("rows"), F.sum("test_rows"), F.sum("null_rows"))
    total = {r[0]: tuple(r)[1:] for r in leaks.collect()}
    rows = {r[0]: r for r in reports.report_seed_leak_check(spark, root).collect()}
    assert set(total) <= set(rows) and all(n[1:] == (0, 0) for n in total.values())


def test_reports_read_measured_outcomes(spark):
    root = os.path.join(data_dir(), "sf0.001")
    t = Tables(spark, root)
    stored = outcomes.campaign_outcomes(spark, root)
    measured = outcomes.measured_attributes(t, stored)
    assert measured.schema.names == t.campaign_attributes.columns and measured.count() == t.campaign_attributes.count()
    spent = {(r.customer_id, r.segment): r.spend_post30 for r in stored.collect()}
    report = reports.travel_report_rows(spark, root, measured)
    assert report.columns == reports.travel_report_rows(spark, root).columns
    rows = report.select("customer_id", "segment", "spend_post30").distinct().collect()
    assert rows and all(spent[r.customer_id, r.segment] == r.spend_post30 for r in rows)


def test_three_way_crosstab_is_complete(spark):
    cells = checks.tier_band_offer_crosstab(spark, os.path.join(data_dir(), "sf0.001")).collect()
    levels = [len({c[i] for c in cells}) for i in range(3)]
    assert len(cells) == levels[0] * levels[1] * levels[2] and sum(c.rows for c in cells) > 0


def test_campaign_is_built_from_a_definition_alone(spark):
    root = os.path.join(data_dir(), "sf0.001")
    spring = dataclasses.replace(campaigns.AUTUMN, name="spring_audience", product="C", units=(160, 161, 450),
                                 tiers=(campaigns.Tier("ALL", None, 100, 10),), cap=900, step=30, holdout="0.5")
    rows = campaigns.run_campaign(spark, root, spring).collect()
    eligible = [r for r in Tables(spark, root).account_profile.where("product = 'C'").collect()]
    assert 0 < len(rows) <= len(eligible) and {r.product for r in rows} == {"C"}
    assert all(r.target <= 900 and (r.target == 900 or r.target % 30 == 0) for r in rows)
    assert sum(r.control_group == "Y" for r in rows) == len(rows) // 2
    assert spark.table("spring_audience").where("customer_id like 'TEST%'").count() == 5
    assert all(r.passed for r in spark.table("spring_audience_checks").collect())
    with pytest.raises(RuntimeError, match="target_range"):
        campaigns.run_campaign(spark, root, dataclasses.replace(spring, cap=901))
    assert spark.table("spring_audience").agg({"target": "max"}).first()[0] <= 900
    wrong = dataclasses.replace(spring, dates=dataclasses.replace(spring.dates, end=dt.date(2023, 1, 1)))
    with pytest.raises(ValueError, match="before start"):
        campaigns.run_campaign(spark, root, wrong)


def test_onboarding_for_another_date(spark, tmp_path):
    root, day = os.path.join(data_dir(), "sf0.001"), dt.date(2023, 12, 31)
    now = {r.account_id: r for r in onboarding.onboarding_status_rows(spark, root).collect()}
    then = onboarding.onboarding_status_rows(spark, root, delivery.onboarding_on(day)).collect()
    assert then and all(now[r.account_id].days_on_book - r.days_on_book == 31 for r in then if r.account_id in now)
    out = delivery.export_dated_csv(spark, root, str(tmp_path), day, ("onboarding_status",), day).first()
    assert out.path.endswith("onboarding_status_20231231") and out.rows == len(then)


@pytest.mark.parametrize("job", [delivery.seasonal_audience, delivery.travel_audience, delivery.rate_audience])
def test_published_audiences_pass_their_checks(spark, job):
    stored = job(spark, os.path.join(data_dir(), "sf0.001"))
    checked = spark.table(f"{job.__name__}_checks").collect()
    assert stored.count() > 0 and all(r.passed for r in checked)
