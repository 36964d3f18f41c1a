"""Co-located layout for the one-row-per-account tables.

Most joins are on ``account_id``. Writing the account tables bucketed and
sorted by it (the same bucket count for all) lets Spark join them without a
shuffle on either side, and a per-account aggregate of transactions is
shuffled once to meet them. Each call writes new tables (a version suffix),
so an earlier layout is never overwritten while jobs may still read it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from reachwise.sources.tables import read_table

ACCOUNT_TABLES = ("account_profile", "card_accounts", "risk_grades")


def write_bucketed_accounts(spark: SparkSession, root: str, buckets: int = 64,
                            tables: tuple[str, ...] = ACCOUNT_TABLES) -> dict[str, str]:
    """Write the account tables bucketed by account_id; returns table -> name.

    Pass the result as ``Tables(spark, root, catalog=...)`` to run jobs on it.
    """
    version = uuid.uuid4().hex[:8]
    names = {}
    for table in tables:
        name = f"{table}_by_account_{version}"
        (read_table(spark, root, table).write.mode("errorifexists").format("parquet")
         .bucketBy(buckets, "account_id").sortBy("account_id").saveAsTable(name))
        names[table] = name
    return names
