"""Landing raw files into clean, partitioned tables.

Raw deliveries repeat rows and carry rows without their key fields. A landing
job reads with the declared schema, quarantines unusable rows as they came,
collapses repeated rows to one per id, and writes the rest partitioned by a
date of the row and then by delivery. Ids that another delivery has already
landed are left out, so every id stays once, and no delivery touches another
one's rows: a re-run replaces its own partitions and yields the same table.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reachwise.session import materialize
from reachwise.sources.schemas import CARD_TXNS, MESSAGE_EVENTS


def _land(raw: DataFrame, id_col: str, required: Sequence[str], part_name: str, part: Column,
          source: str, target: str, quarantine: str, batch: str | None) -> DataFrame:
    spark = raw.sparkSession
    batch = batch or hashlib.sha1(source.encode()).hexdigest()[:12]
    stored = T.StructType([*raw.schema.fields, T.StructField(part_name, T.StringType()),
                           T.StructField("load_batch", T.StringType())])
    usable = F.lit(True)
    for c in required:
        usable = usable & F.col(c).isNotNull()
    good = (raw.where(usable).dropDuplicates([id_col])
            .withColumns({part_name: part, "load_batch": F.lit(batch)}))
    bad = raw.where(~usable).withColumn("load_batch", F.lit(batch))
    try:
        landed = spark.read.schema(stored).parquet(target).where(F.col("load_batch") != batch)
    except AnalysisException:  # the first delivery
        landed = None
    if landed is not None:
        # Copies share their date, so only the delivery's own months or dates are read again.
        parts = [r[0] for r in raw.where(usable).select(part.alias("part")).distinct().collect()]
        earlier = landed.where(F.col(part_name).isin(parts)).select(part_name, id_col)
        good = materialize(good.join(earlier, [part_name, id_col], "left_anti").select(*good.columns))
    (good.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(part_name, "load_batch").parquet(target))
    (bad.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("load_batch").parquet(quarantine))
    return spark.read.schema(stored).parquet(target).select(*raw.columns)


def land_card_txns(spark: SparkSession, source: str, target: str, quarantine: str,
                   batch: str | None = None) -> DataFrame:
    """Land transactions: one row per txn_id, partitioned by transaction month
    (yyyyMM of txn_date, so a late posting lands in its own month). Rows
    missing txn_id, account_id or txn_date go to the quarantine, partitioned
    by delivery. ``batch`` names the delivery (by default after its source).
    Returns the landed table."""
    raw = spark.read.schema(CARD_TXNS).parquet(source)
    return _land(raw, "txn_id", ("txn_id", "account_id", "txn_date"), "txn_month",
                 F.date_format("txn_date", "yyyyMM"), source, target, quarantine, batch)


def land_message_events(spark: SparkSession, source: str, target: str, quarantine: str,
                        batch: str | None = None) -> DataFrame:
    """Land message events: one row per event_id, partitioned by the date of
    capture (a late-loaded row lands in its event's date). Rows without a
    customer go to the quarantine; test customers are kept. Returns the
    landed table."""
    raw = spark.read.schema(MESSAGE_EVENTS).parquet(source)
    return _land(raw, "event_id", ("event_id", "customer_id"), "event_date",
                 F.date_format("captured_at", "yyyy-MM-dd"), source, target, quarantine, batch)
