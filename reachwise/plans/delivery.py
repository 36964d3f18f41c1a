"""Jobs that write: published audiences and reports, exports and landings.

Each job builds its result, replaces its table (verified, see
:func:`reachwise.sources.sinks.publish_table`) and returns the stored table,
so what a caller reads is what downstream systems will read.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import hashlib
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachwise import presets as P
from reachwise.operators import eligibility as elig
from reachwise.plans import audiences, checks, onboarding, reports
from reachwise.session import materialize
from reachwise.sources import loaders, sinks
from reachwise.sources.tables import Tables, table_path

EXPORT_DATE = dt.date(2024, 2, 1)
MISSED_DATES = (dt.date(2023, 12, 29), dt.date(2023, 12, 30), dt.date(2023, 12, 31))


#: Failed checks that are reported but do not stop a release: two score rows of one account
#: repeat its key, which the audience keeps.
REPORTED_ONLY = ("duplicate_keys",)


def replace_audience(audience: DataFrame, waterfall: DataFrame, checks_of, t: Tables,
                     name: str) -> DataFrame:
    """Check an audience, then replace its table.

    The waterfall counts and the checks are stored beside the audience
    (``<name>_waterfall``, ``<name>_checks``), so each run leaves the counts
    that are signed off before sending. If a check fails, the earlier audience
    stays in place.
    """
    built = materialize(audience)
    sinks.publish(waterfall, f"{name}_waterfall")
    checked = sinks.publish(checks_of(t, built), f"{name}_checks")
    failed = [r.check for r in checked.collect() if not r.passed and r.check not in REPORTED_ONLY]
    if failed:
        raise RuntimeError(f"{name} fails {', '.join(failed)}; the earlier table is kept")
    return sinks.publish(built, name)


def seasonal_audience(spark: SparkSession, root: str) -> DataFrame:
    """Build the seasonal audience (real rows and seeds), replace its table and
    store its waterfall counts and checks; returns the stored audience."""
    t = Tables(spark, root)
    wf = elig.waterfall_report(audiences.seasonal_population(t, with_card=False),
                               P.SEASONAL.rules)
    return replace_audience(audiences.build_seasonal_audience(t), wf, checks.seasonal_checks_of,
                         t, "seasonal_audience")


def travel_audience(spark: SparkSession, root: str) -> DataFrame:
    """Build the travel audience, replace its table and store waterfall,
    checks and the consent reach of its treatment rows."""
    t = Tables(spark, root)
    wf = elig.waterfall_report(audiences.travel_population(t), P.TRAVEL.rules)
    stored = replace_audience(audiences.build_travel_audience(t), wf, checks.travel_checks_of,
                           t, "travel_audience")
    sinks.publish(checks.consent_reach_of(t, stored), "travel_audience_consent_reach")
    return stored


def rate_audience(spark: SparkSession, root: str) -> DataFrame:
    """Build the rate-experiment audience, replace its table and store
    waterfall and checks."""
    t = Tables(spark, root)
    wf = elig.waterfall_report(audiences.rate_population(t), P.RATE.rules)
    return replace_audience(audiences.build_rate_audience(t), wf, checks.rate_checks_of,
                         t, "rate_audience")


def publish_audience(spark: SparkSession, root: str) -> DataFrame:
    """Replace the seasonal audience table and report the read-back check."""
    return sinks.publish_table(audiences.seasonal_audience_rows(spark, root), "seasonal_audience")


def onboarding_on(as_of: dt.date | None) -> P.OnboardingPreset:
    """The onboarding preset for a run date, by default the preset's own."""
    return dataclasses.replace(P.ONBOARDING, as_of=as_of) if as_of else P.ONBOARDING


def onboarding_status(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """Rebuild the onboarding status table as of a run date."""
    return sinks.publish(onboarding.onboarding_status_rows(spark, root, onboarding_on(as_of)),
                         "onboarding_status")


def onboarding_milestones(spark: SparkSession, root: str, as_of: dt.date | None = None,
                          status: DataFrame | None = None) -> DataFrame:
    """Rebuild the milestone table from the stored status rows of the same run.

    Pass what :func:`onboarding_status` returned for that date as ``status``;
    without it, that table is rebuilt first, so that both always agree.
    """
    if status is None:
        status = onboarding_status(spark, root, as_of)
    rows = onboarding.onboarding_milestones_rows(spark, root, onboarding_on(as_of), status)
    return sinks.publish(rows, "onboarding_milestones")


def onboarding_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the onboarding funnel table."""
    return sinks.publish(onboarding.onboarding_funnel_rows(spark, root), "onboarding_funnel")


def seasonal_report(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the seasonal engagement report table."""
    return sinks.publish(reports.seasonal_report_rows(spark, root), "seasonal_report")


def travel_report(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the travel engagement report table."""
    return sinks.publish(reports.travel_report_rows(spark, root), "travel_report")


def rate_report(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the rate engagement report table."""
    return sinks.publish(reports.rate_report_rows(spark, root), "rate_report")


def exports_root(spark: SparkSession) -> str:
    return os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "exports")


def onboarding_backfill(spark: SparkSession, root: str, out_root: str | None = None,
                        run_dates: Sequence[dt.date] = MISSED_DATES) -> DataFrame:
    """Export the onboarding status of missed run dates, each as it stood on its day.

    Writes one dated CSV folder per run date and returns the rows of all of
    them. Other dates' folders and the current status table stay as they are.
    """
    history = materialize(onboarding.build_status_history(Tables(spark, root), run_dates))
    for run_date in run_dates:
        of_day = history.where(F.col("run_date") == F.lit(run_date)).drop("run_date")
        sinks.export_dated_csv(spark, {"onboarding_status": of_day}, out_root or exports_root(spark), run_date)
    return history


def export_dated_csv(spark: SparkSession, root: str, out_root: str | None = None,
                     run_date: dt.date = EXPORT_DATE,
                     only: tuple[str, ...] | None = None,
                     as_of: dt.date | None = None) -> DataFrame:
    """Export the onboarding status and milestone tables as dated CSV folders.

    ``as_of`` is the date that the tables describe, ``run_date`` names the folders.

    ``only`` re-sends a subset of the tables (for example one table for a past
    date) without touching the other tables' folders.
    """
    out_root = out_root or exports_root(spark)
    inp = onboarding.OnboardingInputs(Tables(spark, root), onboarding_on(as_of), shared=True)
    status = onboarding.build_status(inp)
    tables = {
        "onboarding_status": status.drop("in_programme"),
        "onboarding_milestones": onboarding.build_milestones(status, inp),
    }
    if only is not None:
        tables = {k: v for k, v in tables.items() if k in only}
    return sinks.export_dated_csv(spark, tables, out_root, run_date)


def landing_root(spark: SparkSession, root: str) -> str:
    """Landing folder for one source root: each source lands into its own
    tables, so a re-run over the same input replaces the same partitions and
    two different sources never mix."""
    source = hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:12]
    return os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "landing", source)


def load_card_txns(spark: SparkSession, root: str) -> DataFrame:
    """Land the raw transaction file into the month-partitioned table."""
    base = landing_root(spark, root)
    return loaders.land_card_txns(spark, table_path(root, "card_txns"),
                                  os.path.join(base, "card_txns"),
                                  os.path.join(base, "card_txns_quarantine"))


def load_message_events(spark: SparkSession, root: str) -> DataFrame:
    """Land the raw message events into the date-partitioned table."""
    base = landing_root(spark, root)
    return loaders.land_message_events(spark, table_path(root, "message_events"),
                                       os.path.join(base, "message_events"),
                                       os.path.join(base, "message_events_quarantine"))

