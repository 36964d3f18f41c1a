"""Reading the input tables.

A table root is a folder holding one Parquet dataset per table
(``<root>/<name>.parquet``, a file or a folder of part files). Reads always use
the declared schema, so Catalyst can push filters and prune columns straight
into the Parquet scan without a schema-inference pass over the files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from reachwise.sources.schemas import TABLES


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table from ``root`` with its declared schema."""
    if name not in TABLES:
        raise KeyError(f"unknown table {name!r}; known: {sorted(TABLES)}")
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))


# Partition column of each landed table (see reachwise.sources.loaders).
LANDED_PARTITIONS = {"card_txns": "txn_month", "message_events": "event_date"}


def read_landed(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a landed, partitioned table with its declared schema plus the
    partition column, so date filters can prune whole partitions."""
    schema = T.StructType([*TABLES[name].fields,
                           T.StructField(LANDED_PARTITIONS[name], T.StringType())])
    return spark.read.schema(schema).parquet(path)


class Tables:
    """Lazy accessor for the input tables under one root folder.

    ``Tables(spark, root).card_txns`` is a fresh scan each time it is used;
    scans are cheap to declare and Catalyst prunes each to what its query needs.
    ``landed`` maps a table name to its landed, partitioned location; jobs
    then add partition filters derived from their date windows. ``catalog``
    maps a table name to a catalog table, such as the bucketed account
    layout of :mod:`reachwise.sources.layout`.
    """

    def __init__(self, spark: SparkSession, root: str, landed: dict[str, str] | None = None,
                 catalog: dict[str, str] | None = None):
        self.spark = spark
        self.root = root
        self.landed = dict(landed or {})
        self.catalog = dict(catalog or {})

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLES:
            raise AttributeError(name)
        if name in self.catalog:
            return self.spark.table(self.catalog[name])
        if name in self.landed:
            return read_landed(self.spark, self.landed[name], name)
        return read_table(self.spark, self.root, name)


def read_jdbc_query(spark: SparkSession, url: str, query: str, properties: dict | None = None,
                    partition_column: str | None = None, lower_bound: int | None = None,
                    upper_bound: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """Read the result of a query on a remote database as a DataFrame.

    For large results pass a numeric ``partition_column`` with its bounds and
    ``num_partitions``: Spark then issues one range query per partition from
    the executors instead of reading the whole result through one connection.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", f"({query}) q")
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", lower_bound).option("upperBound", upper_bound)
                  .option("numPartitions", num_partitions))
    return reader.load()
