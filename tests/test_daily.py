"""The daily run on sound inputs, run again, and with an input that is missing."""

from __future__ import annotations

import datetime as dt
import os

from reachwise.plans import daily, onboarding
from reachwise.sources import sinks
from tests.conftest import data_dir, rows_of_spark

DAY = dt.date(2024, 2, 1)


def test_daily_run_stores_and_sends_and_survives_a_missing_input(spark, tmp_path):
    root, out = os.path.join(data_dir(), "sf0.001"), str(tmp_path / "out")
    first = {r.table_name: r for r in daily.daily_run(spark, root, DAY, out).collect()}
    assert list(first) == [t.name for t in daily.DAILY_TABLES]
    assert {r.state for r in first.values()} == {"built"}
    assert {n for n, r in first.items() if r.sent_rows is not None} == {"onboarding_status", "onboarding_milestones"}
    for name, row in first.items():
        assert row.rows == spark.table(name).count() > 0
        assert row.sent_rows in (None, row.rows)
    assert rows_of_spark(spark.table("onboarding_milestones")) == rows_of_spark(onboarding.onboarding_milestones_rows(spark, root))

    partial = tmp_path / "partial"  # every input but the wallets, which only the status needs
    partial.mkdir()
    for file in os.listdir(root):
        if file != "wallet_enrolments.parquet":
            os.symlink(os.path.join(root, file), partial / file)
    stored = rows_of_spark(spark.table("onboarding_status"))
    second = {r.table_name: r for r in daily.daily_run(spark, str(partial), DAY + dt.timedelta(days=1), out).collect()}
    assert [second[n].state for n in ("onboarding_status", "onboarding_milestones")] == ["failed", "skipped"]
    assert all(r.state == "built" and r.rows == first[n].rows for n, r in second.items() if not n.startswith("onboarding_s") and n != "onboarding_milestones")
    assert second["onboarding_status"].rows is None and second["onboarding_milestones"].sent_rows is None
    assert rows_of_spark(spark.table("onboarding_status")) == stored
    assert sorted(os.listdir(out)) == [os.path.basename(sinks.export_folder(out, n, DAY)) for n in ("onboarding_milestones", "onboarding_status")]
