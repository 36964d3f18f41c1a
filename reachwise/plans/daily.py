"""The daily run: every onboarding table and campaign report, then what the platform is sent."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from reachwise.plans import delivery
from reachwise.sources import sinks

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DailyTable:
    """A stored table: ``rebuild(spark, root, as_of)`` replaces it, from the stored tables it ``reads``."""

    name: str
    rebuild: Callable[[SparkSession, str, dt.date], DataFrame]
    reads: tuple[str, ...] = ()
    sent: bool = False


def _milestones(spark: SparkSession, root: str, as_of: dt.date) -> DataFrame:
    return delivery.onboarding_milestones(spark, root, as_of, spark.table("onboarding_status"))


#: In an order in which each table comes after those it reads.
DAILY_TABLES = (
    DailyTable("onboarding_status", delivery.onboarding_status, sent=True),
    DailyTable("onboarding_milestones", _milestones, reads=("onboarding_status",), sent=True),
    DailyTable("onboarding_funnel", lambda spark, root, _: delivery.onboarding_funnel(spark, root)),
    DailyTable("seasonal_report", lambda spark, root, _: delivery.seasonal_report(spark, root)),
    DailyTable("travel_report", lambda spark, root, _: delivery.travel_report(spark, root)),
    DailyTable("rate_report", lambda spark, root, _: delivery.rate_report(spark, root)),
)


def daily_run(spark: SparkSession, root: str, run_date: dt.date = delivery.EXPORT_DATE,
              out_root: str | None = None, tables: Sequence[DailyTable] = DAILY_TABLES) -> DataFrame:
    """Rebuild the tables with data up to the day before ``run_date``, then export those that are sent.

    A table that cannot be built is logged and keeps its last stored version;
    tables that read it are skipped and keep theirs. The others are built and
    sent all the same. Running a date again replaces its tables and folders.
    An export that fails ends the run with its error.

    Returns one row per table: state ('built', 'failed' or 'skipped'), the
    rows now stored and the rows sent.
    """
    rows: dict[str, int] = {}
    states: dict[str, str] = {}
    for table in tables:
        if any(states.get(name, "built") != "built" for name in table.reads):
            states[table.name] = "skipped"
            continue
        try:
            rows[table.name] = table.rebuild(spark, root, run_date - dt.timedelta(days=1)).count()
            states[table.name] = "built"
        except Exception:
            log.exception("%s was not built; its last version stays", table.name)
            states[table.name] = "failed"

    to_send = {t.name: spark.table(t.name) for t in tables if t.sent and t.name in rows}
    exported = sinks.export_dated_csv(spark, to_send, out_root or delivery.exports_root(spark), run_date)
    sent = {r.table_name: r.rows for r in exported.collect()}
    return spark.createDataFrame(
        [(name, state, rows.get(name), sent.get(name)) for name, state in states.items()],
        "table_name string, state string, rows bigint, sent_rows bigint")
