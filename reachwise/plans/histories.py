"""How onboarding accounts changed over time: periods, changes since the last run, survival."""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reachwise import presets as P
from reachwise.functions.columns import yes_no
from reachwise.operators import onboarding as ob
from reachwise.plans.delivery import exports_root
from reachwise.plans.onboarding import OnboardingInputs, build_status_history
from reachwise.session import materialize
from reachwise.sources import sinks
from reachwise.sources.tables import Tables

LAST_RUN, THIS_RUN = dt.date(2023, 12, 24), dt.date(2023, 12, 31)


def build_status_periods(t: Tables, preset: P.OnboardingPreset = P.ONBOARDING) -> DataFrame:
    """One row per account and longest period in which none of its tasks changed.

    A task stays done from the first day on which it was known, so an account's periods begin
    on its opening day and on those few days; no row per day is ever made.
    """
    until = F.lit(preset.as_of)
    activated = F.when(F.col("card_activated") == "Y", F.coalesce("activation_date", "open_date"))
    cohort = (ob.onboarding_cohort(t.card_accounts, preset).where(F.col("open_date") <= until)
              .select("account_id", "open_date", "app_linked", activated.alias("card_activated_from")).distinct())
    tasks = ("card_activated", *ob.DATED_FLAGS)
    known = cohort.join(ob.flags_known_from(t.card_txns, t.wallet_enrolments, preset), "account_id", "left")
    begins = F.array("open_date", *[F.greatest(f"{c}_from", "open_date") for c in tasks])
    begins = F.array_sort(F.array_distinct(F.filter(begins, lambda day: day <= until)))
    periods = known.withColumn("_begins", begins).select("*", F.posexplode("_begins").alias("_place", "valid_from"))
    flags = periods.withColumns({
        "valid_to": F.coalesce(F.date_sub(F.get("_begins", F.col("_place") + 1), 1), until),
        **{c: yes_no(F.col(f"{c}_from") <= F.col("valid_from")) for c in tasks}})
    return flags.select("account_id", "valid_from", "valid_to", "app_linked", "card_activated", "wallet", "card_used",
                        "scheme_purchase", "statement_paid", ob.task_score().alias("tasks_done"))


def onboarding_status_periods(spark: SparkSession, root: str) -> DataFrame:
    """The history of each new account's tasks, from its opening to the preset's date."""
    return build_status_periods(Tables(spark, root))


def table_changes(before: DataFrame | None, after: DataFrame, key: str, ignored: Sequence[str] = ()) -> DataFrame:
    """Rows that were added, changed or removed between two versions of a table.

    Rows belong together by ``key``, which is unique and not NULL. A row has changed if a column
    outside ``ignored`` differs; NULL equals NULL. Removed rows have their old values, others
    the new ones. Without an earlier version every row is added.
    """
    if before is None:
        before = after.limit(0)
    old, new = (df.select(F.col(key).alias(f"_{name}_key"), F.struct(*after.columns).alias(name))
                for df, name in ((before, "old"), (after, "new")))
    compared = [c for c in after.columns if c != key and c not in ignored]
    same = F.struct(*[F.col("old")[c] for c in compared]).eqNullSafe(F.struct(*[F.col("new")[c] for c in compared]))
    change = F.when(F.col("_old_key").isNull(), "added").when(F.col("_new_key").isNull(), "removed").when(~same, "changed")
    return (new.join(old, F.col("_new_key") == F.col("_old_key"), "full").withColumn("change", change)
            .where("change is not null").withColumn("_row", F.coalesce("new", "old")).select("change", "_row.*"))


def status_changes_export(spark: SparkSession, root: str, run_date: dt.date = THIS_RUN, last_run: dt.date | None = LAST_RUN,
                          out_root: str | None = None) -> DataFrame:
    """Export only the onboarding status rows that differ from those of the last run.

    Each run's version of the status is kept as a table of its own, per source and date, for the
    next run to compare with. If the last run's is missing it is rebuilt as it stood on its day;
    ``last_run=None`` sends everything as added. A day that passes changes ``days_on_book`` in every row, so that
    column alone does not count. Running a date again replaces its version and its CSV folder
    by the same rows.
    """
    source = hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:12]
    name = lambda day: f"onboarding_status_{source}_{day:%Y%m%d}"
    missing = [day for day in (last_run,) if day and not spark.catalog.tableExists(name(day))]
    history = materialize(build_status_history(Tables(spark, root), [run_date, *missing]))
    for day in (run_date, *missing):
        sinks.publish_table(history.where(F.col("run_date") == F.lit(day)).drop("run_date"), name(day))
    before = spark.table(name(last_run)) if last_run else None
    changes = materialize(table_changes(before, spark.table(name(run_date)), "account_id", ignored=("days_on_book",)))
    sinks.export_dated_csv(spark, {"onboarding_status_changes": changes}, out_root or exports_root(spark), run_date)
    return changes


def survival(durations: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Share of each group that has reached its goal by each day, by the product-limit estimate.

    ``durations`` has the groups, ``day`` and ``reached``: the day on which the goal was reached,
    or the last day on which it is known not to have been. Only counts per group and day are
    put in order. Days on which nothing was reached have no row.
    """
    counts = durations.groupBy(*groups, "day").agg(F.count(F.lit(1)).alias("_left"), F.count_if("reached").alias("reached"))
    ordered = Window.partitionBy(*groups).orderBy("day")
    at_risk = F.sum("_left").over(ordered.rowsBetween(0, Window.unboundedFollowing))
    kept = 1 - F.col("reached") / F.col("at_risk")
    shares = counts.withColumn("at_risk", at_risk).withColumn(
        "share", 1 - F.product(kept).over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
    return shares.where("reached > 0").select(*groups, "day", "at_risk", "reached", "share")


def milestone_survival(spark: SparkSession, root: str) -> DataFrame:
    """Share of new accounts that reach each milestone by each day after opening, per product.

    Accounts that are younger than a day count only up to their age, not as failures.
    """
    inp = OnboardingInputs(Tables(spark, root))
    as_of = F.lit(inp.preset.as_of)
    opened = inp.milestones().where(F.col("open_date") <= as_of).join(inp.cohort.select("account_id", "product"), "account_id")
    dates = F.array(*[F.struct(F.lit(m).alias("milestone"), F.col(f"{m}_date").alias("_date")) for m in ob.MILESTONES])
    reached = F.coalesce(F.col("_date") <= as_of, F.lit(False))
    day = F.greatest(F.datediff(F.when(reached, F.col("_date")).otherwise(as_of), "open_date"), F.lit(0))
    durations = opened.select("product", "open_date", F.inline(dates)).select("milestone", "product", day.alias("day"), reached.alias("reached"))
    return survival(durations, ["milestone", "product"])
