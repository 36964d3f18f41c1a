"""Plan checks: no Python UDF anywhere, pushed-down filters, single scans of the
transactions, and no single-partition exchange over a large input."""

from __future__ import annotations

import os

import pytest

from reachwise.plans import audiences, checks, onboarding, reports
from tests.conftest import data_dir

QUERIES = {
    "seasonal_waterfall_report": audiences.seasonal_waterfall_report,
    "seasonal_spend_baseline": audiences.seasonal_spend_baseline,
    "seasonal_tier": audiences.seasonal_tier,
    "travel_period_spend": audiences.travel_period_spend,
    "enrich_transactions": audiences.enrich_transactions,
    "monthly_spend_summary": audiences.monthly_spend_summary,
    "transactor_flag": audiences.transactor_flag,
    "activity_totals": onboarding.activity_totals,
    "onboarding_milestones": onboarding.onboarding_milestones_rows,
    "onboarding_funnel": onboarding.onboarding_funnel_rows,
    "seasonal_report": reports.seasonal_report_rows,
    "duplicate_rows": checks.duplicate_rows,
    "profile": checks.profile,
}


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def single_partition_ok(plan: str) -> bool:
    """A single-partition exchange may only gather partial aggregates
    (one row per task), never raw rows."""
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            child = lines[i + 1] if i + 1 < len(lines) else ""
            if "HashAggregate" not in child and "ObjectHashAggregate" not in child:
                return False
    return True


# The duplicate audit reads the transactions twice on purpose: a narrow
# txn_id-only pass for the repeat counts, then the rows to join them to.
TWO_SCANS = {"duplicate_rows"}


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_plan_is_jvm_only_and_scans_transactions_once(spark, name):
    plan = plan_text(QUERIES[name](spark, os.path.join(data_dir(), "sf0.001")))
    assert "EvalPython" not in plan
    assert plan.count("card_txns.parquet") <= (2 if name in TWO_SCANS else 1)
    assert single_partition_ok(plan)


def test_filters_and_columns_reach_the_scan(spark):
    df = audiences.seasonal_spend_baseline(spark, os.path.join(data_dir(), "sf0.001"))
    scan = [line for line in plan_text(df).splitlines() if "card_txns.parquet" in line][0]
    assert "EqualTo(txn_type,SCH)" in scan and "In(business_" in scan
    columns = scan[scan.index("[") + 1:scan.index("]")]
    for unused in ("merchant_name", "wallet_type", "entry_mode", "posted_at", "category"):
        assert unused not in columns


def test_bucketed_account_tables_join_without_shuffle(spark):
    from reachwise.operators import eligibility as elig
    from reachwise.sources.layout import write_bucketed_accounts
    from reachwise.sources.tables import Tables

    root = os.path.join(data_dir(), "sf0.001")
    names = write_bucketed_accounts(spark, root, buckets=4, tables=("account_profile", "card_accounts"))
    t = Tables(spark, root, catalog=names)
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = elig.account_base(t.account_profile, t.card_accounts, ("A", "B", "C"))
        plan = plan_text(df)
        assert "SortMergeJoin" in plan and "Exchange" not in plan
        plain = elig.account_base(Tables(spark, root).account_profile,
                                  Tables(spark, root).card_accounts, ("A", "B", "C"))
        assert sorted(map(tuple, df.collect())) == sorted(map(tuple, plain.collect()))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)


def _job_functions():
    import inspect

    out = []
    for module in (audiences, checks, onboarding, reports):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"]:
                out.append((f"{module.__name__.rsplit('.', 1)[-1]}.{name}", fn))
    return out


# Jobs with one deliberate single-partition step over a small, bounded set:
# the seed numbering (seed rows only: groups x scenarios) and the per-value
# offsets of the leading score (about a hundred rows).
BOUNDED_SINGLE_PARTITION = {
    "audiences.append_seeds", "audiences.seasonal_audience_rows", "audiences.travel_audience_rows",
    "audiences.rate_audience_rows", "audiences.travel_seed_rows", "checks.consent_reach",
    "audiences.rank_by_scores",
}


@pytest.mark.parametrize("name,fn", _job_functions(), ids=[n for n, _ in _job_functions()])
def test_every_job_plan_stays_in_the_jvm(spark, name, fn):
    plan = plan_text(fn(spark, os.path.join(data_dir(), "sf0.001")))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert single_partition_ok(plan) or name in BOUNDED_SINGLE_PARTITION


@pytest.mark.parametrize("build", [reports.seasonal_report_rows, reports.travel_report_rows,
                                   reports.rate_report_rows])
def test_reports_unpivot_contacts_once(spark, build):
    plan = plan_text(build(spark, os.path.join(data_dir(), "sf0.001")))
    assert plan.count("Generate inline") == 1
