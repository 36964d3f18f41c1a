"""Sinks: replacing tables and delivering dated CSV exports."""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reachwise.session import materialize


def _fingerprint(df: DataFrame) -> DataFrame:
    """Row count and an order-free checksum of all values (multiset digest)."""
    cols = [x for c in df.columns for x in (F.col(f"`{c}`"), F.col(f"`{c}`").isNull())]
    h1 = F.xxhash64(*cols).cast(T.DecimalType(38, 0))
    h2 = F.xxhash64(F.lit("second"), *cols).cast(T.DecimalType(38, 0))
    return df.agg(F.count(F.lit(1)).alias("n"), F.sum(h1).alias("s"), F.sum(h2).alias("s2"))


def table_root(spark: SparkSession) -> str:
    """Folder holding the versions of published tables: under the warehouse."""
    return os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "reachwise_tables")


def _same_columns(a: T.StructType, b: T.StructType) -> bool:
    return [(f.name, f.dataType) for f in a.fields] == [(f.name, f.dataType) for f in b.fields]


def _point_table(spark: SparkSession, name: str, path: str, schema: T.StructType) -> None:
    """Make table ``name`` show the rows at ``path``; on failure it shows what it did before.

    A table with the same columns is moved in one catalog call. Otherwise the
    new table is made under another name first, and the names are swapped.
    """
    if not spark.catalog.tableExists(name):
        spark.catalog.createTable(name, path=path, source="parquet")
    elif _same_columns(spark.table(name).schema, schema):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
        spark.catalog.refreshTable(name)
    else:
        new, old = (f"{name}_{tag}_{uuid.uuid4().hex[:8]}" for tag in ("new", "old"))
        spark.catalog.createTable(new, path=path, source="parquet")
        spark.sql(f"ALTER TABLE {name} RENAME TO {old}")
        try:
            spark.sql(f"ALTER TABLE {new} RENAME TO {name}")
        except Exception:
            spark.sql(f"ALTER TABLE {old} RENAME TO {name}")
            raise
        spark.sql(f"DROP TABLE {old}")


def publish_table(df: DataFrame, name: str, root: str | None = None) -> DataFrame:
    """Replace table ``name`` with the rows of ``df`` and verify the stored copy.

    The rows are checkpointed (computed once), then written to a new version
    folder ``<root>/<name>/<version>`` made by this call. Only when the stored
    copy matches the built rows (same column names and types, same count and
    the same order-free checksum of every value) is the table pointed at the
    new version, so a failed or mismatching write leaves the earlier table in
    place, and the table never shows rows of earlier runs. Earlier versions are
    left for the storage retention policy to expire. Returns one row: table
    name, rows written, rows read back and whether they match.
    """
    spark = df.sparkSession
    root = root or table_root(spark)
    built = materialize(df)
    version = os.path.join(root, name, f"v{dt.datetime.now():%Y%m%d%H%M%S}_{uuid.uuid4().hex[:8]}")
    built.write.mode("errorifexists").parquet(version)
    stored = spark.read.parquet(version)
    a = _fingerprint(built).first()
    b = _fingerprint(stored).first()
    matches = bool(a["n"] == b["n"] and a["s"] == b["s"] and a["s2"] == b["s2"]
                   and _same_columns(stored.schema, built.schema))
    if not matches:
        raise RuntimeError(f"stored copy of {name} at {version} differs from the built rows; "
                           "the earlier table is kept")
    _point_table(spark, name, version, stored.schema)
    back = spark.table(name).count()
    return spark.createDataFrame(
        [(name, int(a["n"]), int(back), matches and back == a["n"])],
        "table_name string, rows_written bigint, rows_read_back bigint, matches boolean")


def publish(df: DataFrame, name: str) -> DataFrame:
    """Replace table ``name`` with ``df`` and return the stored table."""
    publish_table(df, name)
    return df.sparkSession.table(name)


CSV_OPTIONS = {"header": "true", "escape": "\"", "multiLine": "true",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def export_folder(root: str, table: str, run_date: dt.date) -> str:
    return os.path.join(root, f"{table}_{run_date:%Y%m%d}")


def export_dated_csv(spark: SparkSession, tables: Mapping[str, DataFrame], root: str,
                     run_date: dt.date) -> DataFrame:
    """Write each table to ``<root>/<table>_<yyyymmdd>/`` as CSV with a header.

    NULL is an empty field and dates are yyyy-MM-dd. Text is kept as it is:
    fields with quotes (doubled) or line breaks are quoted, so read the folder
    back with ``CSV_OPTIONS``. Overwrite mode replaces
    only that date's folder, so re-running a date (or re-sending one table for
    a past date) leaves other dates untouched. Returns one row per table with
    its folder and the number of data rows written.
    """
    out = []
    for name, df in tables.items():
        path = export_folder(root, name, run_date)
        rows = materialize(df)
        (rows.write.mode("overwrite").options(**CSV_OPTIONS).option("nullValue", "")
         .option("emptyValue", "\"\"").option("dateFormat", "yyyy-MM-dd")
         .option("timestampFormat", "yyyy-MM-dd HH:mm:ss").csv(path))
        out.append((name, path, rows.count()))
    return spark.createDataFrame(out, "table_name string, path string, rows bigint")
