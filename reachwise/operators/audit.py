"""Audit: frequencies, cross-tabs, duplicates and column profiles."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reachwise.functions.columns import thousands
from reachwise.session import materialize


def frequency(df: DataFrame, cols: Sequence[str], within: Sequence[str] = ()) -> DataFrame:
    """Count per value combination (NULL is its own value), the count with
    thousands separators, and its share within the parent group ``within``
    (of the whole table when empty).

    The share window runs over the grouped counts, one row per combination,
    never over the input rows.
    """
    counts = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("rows"))
    parent = Window.partitionBy(*within) if within else Window.partitionBy()
    return counts.select(
        *cols, "rows", thousands("rows").alias("rows_text"),
        (F.col("rows") / F.sum("rows").over(parent)).cast("double").alias("share"))


def crosstab(df: DataFrame, *columns: str, count_name: str = "rows") -> DataFrame:
    """Dense counts: every combination of the columns' non-NULL levels, zero cells included.

    A level that occurs only beside a NULL has its cells too. Rows with a NULL in any column are
    not counted. The rows are counted once; the levels come from those counts, and their
    combinations are the result's own rows.
    """
    counts = materialize(df.groupBy(*columns).agg(F.count(F.lit(1)).alias(count_name)))
    levels = [counts.where(F.col(c).isNotNull()).select(c).distinct() for c in columns]
    return reduce(DataFrame.crossJoin, levels).join(counts, list(columns), "left").select(
        *columns, F.coalesce(count_name, F.lit(0)).cast("long").alias(count_name))


def fixed_crosstab(df: DataFrame, row: str, row_levels: Sequence[str], column: str,
                   column_levels: Sequence[str], count_name: str = "rows") -> DataFrame:
    """Counts for a fixed grid of levels in one aggregate, empty cells as 0."""
    aggs, cells = [], []
    for i, r in enumerate(row_levels):
        for j, c in enumerate(column_levels):
            name = f"_c{i}_{j}"
            aggs.append(F.count_if((F.col(row) == r) & (F.col(column) == c)).alias(name))
            cells.append(F.struct(F.lit(r).alias(row), F.lit(c).alias(column),
                                  F.col(name).cast("long").alias(count_name)))
    return df.agg(*aggs).select(F.inline(F.array(*cells)))


def duplicate_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Every row whose key occurs more than once, with ``dupe_count``.

    Counts per key come from a partial aggregate, and only repeated keys are
    joined back to the rows; a window per key would gather a heavily repeated
    key in one task, while adaptive execution can split a skewed join.
    """
    counts = (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("dupe_count"))
              .where(F.col("dupe_count") > 1))
    return df.join(counts, list(keys)).select(*df.columns, "dupe_count")


def _as_text(c: str, dtype: T.DataType):
    col = F.col(c)
    if isinstance(dtype, T.TimestampNTZType) or isinstance(dtype, T.TimestampType):
        return F.date_format(col, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    if isinstance(dtype, T.DateType):
        return F.date_format(col, "yyyy-MM-dd")
    return col.cast("string")


def profile(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Row count, null count, minimum and maximum (as text) per column.

    One aggregate over the table for all columns; NULLs are skipped by the
    minimum and maximum and counted separately.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(cols):
        aggs += [F.count_if(F.col(c).isNull()).alias(f"_n{i}"),
                 F.min(c).alias(f"_lo{i}"), F.max(c).alias(f"_hi{i}")]
    one = df.agg(*aggs)
    cells = []
    for i, c in enumerate(cols):
        cells.append(F.struct(
            F.lit(c).alias("column_name"), F.col("_rows").cast("long").alias("rows"),
            F.col(f"_n{i}").cast("long").alias("nulls"),
            _as_text(f"_lo{i}", types[c]).alias("min_value"),
            _as_text(f"_hi{i}", types[c]).alias("max_value")))
    return one.select(F.inline(F.array(*cells)))


def _seed_gaps(seeds: DataFrame, real: DataFrame, groups: Sequence[str], control: str,
               expected: Sequence[tuple[str, str, str | None, int]]) -> DataFrame:
    """``detail``: differences between expected and actual seeds, summed over flag patterns."""
    patterns = sorted({e[:3] for e in expected}, key=str)
    per_group = real.groupBy(*groups).agg(*[F.count_if(F.col(control) == c).alias(f"_{c}") for c in "NY"])
    wanted, found = [], []
    for i, (flag, activated, qualified) in enumerate(patterns):
        needs = [e[3] for e in expected if e[:3] == (flag, activated, qualified)]
        wanted.append(sum((F.count_if(F.col(f"_{flag}") >= n) for n in needs), F.lit(0)).alias(f"n{i}"))
        match = (F.col(control) == flag) & (F.col("offer_activated") == activated)
        if qualified is not None:
            match = match & (F.col("spend_qualified") == qualified)
        found.append((-F.count_if(match)).alias(f"n{i}"))
    both = per_group.agg(*wanted).unionByName(seeds.agg(*found))
    return both.agg(sum((F.abs(F.sum(f"n{i}")) for i in range(len(patterns))), F.lit(0)).alias("detail"))


def audience_checks(audience: DataFrame, waterfall: DataFrame, *,
                    keys: Sequence[str], stratum: str, fraction: str,
                    required: Sequence[str], seed_groups: Sequence[str],
                    expected_seeds: Sequence[tuple[str, str, str | None, int]],
                    target: str | None = "target", step: int = 100, cap: int = 6000,
                    control: str = "control_group", seed_prefix: str = "TEST_") -> DataFrame:
    """The manual checks of a built audience, one row per check.

    duplicate_keys: rows whose ``keys`` repeat; waterfall_sum: the waterfall's
    accounts minus its total; unassigned: real rows with a NULL in any
    ``required`` column; target_range: real targets that are not a multiple
    of ``step`` or exceed ``cap``; control_share: strata whose control count
    is not floor(fraction * n); seed_coverage: seeds missing from the audience or
    too many (``expected_seeds`` lists, per scenario, the seed's control flag,
    activated and qualified flags and how many rows with that control flag a
    group needs to have one).
    ``detail`` counts offending rows (the difference for the waterfall);
    ``passed`` is true when it is 0. Every check is one small aggregate.
    """
    from reachwise.functions.columns import exact_floor_share

    is_seed = F.col(keys[0]).startswith(seed_prefix)
    real = audience.where(~is_seed)
    checks: list[tuple[str, DataFrame]] = []
    checks.append(("duplicate_keys", audience.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
                   .where(F.col("n") > 1).agg(F.sum("n").alias("detail"))))
    checks.append(("waterfall_sum", waterfall.agg((F.sum("accounts") - F.max("total")).alias("detail"))))
    missing = F.lit(False)
    for c in required:
        missing = missing | F.col(c).isNull()
    checks.append(("unassigned", real.agg(F.count_if(missing).alias("detail"))))
    if target is not None:
        bad = (F.col(target) % step != 0) | (F.col(target) > cap)
        checks.append(("target_range", real.agg(F.count_if(bad).alias("detail"))))
    share = (real.groupBy(stratum).agg(F.count(F.lit(1)).alias("n"),
                                       F.count_if(F.col(control) == "Y").alias("y"))
             .agg(F.count_if(F.col("y") != exact_floor_share(fraction, F.col("n"))).alias("detail")))
    checks.append(("control_share", share))
    checks.append(("seed_coverage", _seed_gaps(audience.where(is_seed), real, seed_groups, control,
                                               expected_seeds)))
    out = None
    for name, df in checks:
        row = df.select(F.lit(name).alias("check"),
                        F.coalesce(F.col("detail"), F.lit(0)).cast("long").alias("detail"))
        out = row if out is None else out.unionByName(row)
    return out.select("check", (F.col("detail") == 0).alias("passed"), "detail")
