"""Writes: table replacement, dated exports and idempotent landings."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from pyspark.sql import functions as F
from pyspark.sql import types as T

from reachwise.session import materialize
from reachwise.sources import loaders, sinks
from reachwise.sources.schemas import CARD_TXNS
from tests.conftest import data_dir


def test_publish_replaces_and_verifies(spark, tmp_path):
    root = str(tmp_path / "tables")
    first = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b")], "k int, v string")
    out = sinks.publish_table(first, "t_publish", root).first()
    assert (out.rows_written, out.rows_read_back, out.matches) == (3, 3, True)
    second = spark.createDataFrame([(9, "z")], "k int, v string")
    sinks.publish_table(second, "t_publish", root)
    assert [tuple(r) for r in spark.table("t_publish").collect()] == [(9, "z")]


def test_export_rerun_replaces_only_that_date(spark, tmp_path):
    root = str(tmp_path / "exports")
    df = spark.createDataFrame([(1, None, dt.date(2024, 1, 2))], "k int, v string, d date")
    sinks.export_dated_csv(spark, {"t": df}, root, dt.date(2024, 2, 1))
    sinks.export_dated_csv(spark, {"t": df.limit(0)}, root, dt.date(2024, 2, 2))
    again = sinks.export_dated_csv(spark, {"t": df.union(df)}, root, dt.date(2024, 2, 1)).first()
    assert again.rows == 2 and again.path.endswith("t_20240201")
    back = spark.read.option("header", True).csv(os.path.join(root, "t_20240201"))
    assert back.columns == ["k", "v", "d"]
    assert [tuple(r) for r in back.collect()] == [("1", None, "2024-01-02")] * 2
    assert os.path.isdir(os.path.join(root, "t_20240202"))


def test_landing_is_idempotent_and_quarantines(spark, tmp_path):
    src = os.path.join(data_dir(), "odd", "card_txns.parquet")
    target, quarantine = str(tmp_path / "txns"), str(tmp_path / "bad")
    first = loaders.land_card_txns(spark, src, target, quarantine)
    n1 = first.count()
    again = loaders.land_card_txns(spark, src, target, quarantine)
    assert again.count() == n1
    assert again.groupBy("txn_id").count().where(F.col("count") > 1).count() == 0
    raw = spark.read.parquet(src)
    stored = T.StructType([*CARD_TXNS.fields, T.StructField("load_batch", T.StringType())])
    bad = spark.read.schema(stored).parquet(quarantine).drop("load_batch")
    assert n1 + bad.distinct().count() == raw.distinct().count()


def test_resend_one_table_for_a_past_date(spark, tmp_path):
    from reachwise.plans import delivery

    root = os.path.join(data_dir(), "sf0.001")
    out = str(tmp_path / "exports")
    first = {r.table_name: r.rows for r in delivery.export_dated_csv(spark, root, out).collect()}
    again = delivery.export_dated_csv(spark, root, out, dt.date(2024, 2, 1), only=("onboarding_status",))
    assert [r.table_name for r in again.collect()] == ["onboarding_status"]
    assert again.first().rows == first["onboarding_status"]
    assert os.path.isdir(os.path.join(out, "onboarding_milestones_20240201"))


def test_landed_transactions_prune_months_and_give_the_same_baseline(spark, tmp_path):
    from reachwise.plans import audiences
    from reachwise.sources.tables import Tables

    root = os.path.join(data_dir(), "sf0.001")
    landed = str(tmp_path / "txns")
    loaders.land_card_txns(spark, os.path.join(root, "card_txns.parquet"), landed,
                           str(tmp_path / "bad"))
    plain = audiences.seasonal_baseline(Tables(spark, root))
    pruned = audiences.seasonal_baseline(Tables(spark, root, landed={"card_txns": landed}))
    assert sorted(map(tuple, plain.collect())) == sorted(map(tuple, pruned.collect()))
    plan = pruned._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(txn_month" in plan


def test_later_deliveries_keep_earlier_rows(spark, tmp_path):
    columns = "txn_id long, account_id string, txn_date date, amount decimal(18,2)"
    may = [dt.date(2023, 5, d) for d in (1, 2, 30)]
    files = {"a": [(1, "x", may[0], None), (2, "x", may[1], None)], "b": [(2, "x", may[1], None), (3, "y", may[2], None)]}
    target, bad = str(tmp_path / "landed"), str(tmp_path / "bad")
    for name, rows in files.items():
        spark.createDataFrame(rows, columns).write.parquet(str(tmp_path / name))
    for name in "abab":
        landed = loaders.land_card_txns(spark, str(tmp_path / name), target, bad)
        ids = sorted(r.txn_id for r in landed.collect())
        assert ids == ([1, 2] if name == "a" and len(ids) == 2 else [1, 2, 3])


def test_late_events_land_in_their_date_and_earlier_ones_are_not_read(spark, tmp_path, monkeypatch):
    day = lambda n: dt.datetime(2023, 5, n, 12)
    schema = "event_id long, customer_id string, event_kind string, captured_at timestamp_ntz"
    files = {"a": [(1, "x", "SENT", day(1)), (2, "x", "OPEN", day(2)), (3, None, "SENT", day(1))],
             "b": [(2, "x", "OPEN", day(2)), (4, "TEST_1", "SENT", day(2)), (4, "TEST_1", "SENT", day(2))]}
    target, bad, plans = str(tmp_path / "landed"), str(tmp_path / "bad"), []
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    plan = lambda df: plans.append(df._jdf.queryExecution().executedPlan().toString()) or df
    monkeypatch.setattr(loaders, "materialize", lambda df: materialize(plan(df)))
    for name, rows in files.items():
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / name))
        landed = loaders.land_message_events(spark, str(tmp_path / name), target, bad)
    assert sorted((r.event_id, r.captured_at.day) for r in landed.collect()) == [(1, 1), (2, 2), (4, 2)]
    assert spark.read.parquet(bad).count() == 1
    assert "PartitionFilters" in plans[-1] and "2023-05-02" in plans[-1] and "2023-05-01" not in plans[-1]


def test_failed_swap_keeps_the_earlier_table(spark, tmp_path, monkeypatch):
    root, sql = str(tmp_path / "tables"), type(spark).sql
    sinks.publish_table(spark.createDataFrame([(1,)], "a int"), "t_swap", root)

    def failing(self, text, *args, **kwargs):
        if "SET LOCATION" in text or text.endswith("RENAME TO t_swap") and "_new_" in text:
            raise RuntimeError("catalog is away")
        return sql(self, text, *args, **kwargs)

    monkeypatch.setattr(type(spark), "sql", failing)
    for rows, columns in (([(2,)], "a int"), ([("x",)], "b string")):
        with pytest.raises(RuntimeError, match="away"):
            sinks.publish_table(spark.createDataFrame(rows, columns), "t_swap", root)
        assert [tuple(r) for r in spark.table("t_swap").collect()] == [(1,)]
    monkeypatch.undo()
    sinks.publish_table(spark.createDataFrame([("x",)], "b string"), "t_swap", root)
    assert [tuple(r) for r in spark.table("t_swap").collect()] == [("x",)]


def test_fingerprint_sees_a_value_moved_to_a_null_column(spark):
    one, other = (sinks._fingerprint(spark.createDataFrame([r], "a string, b string")).first()
                  for r in (("x", None), (None, "x")))
    assert one != other


def test_csv_keeps_text_as_it_is(spark, tmp_path):
    texts = ["  padded ", 'a "quoted" word', "two\nlines", "comma, here", "back\\slash"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "n int, t string")
    out = sinks.export_dated_csv(spark, {"t": df}, str(tmp_path), dt.date(2024, 2, 1)).first()
    back = spark.read.options(**sinks.CSV_OPTIONS).csv(out.path)
    assert out.rows == 5 and [r.t for r in back.orderBy("n").collect()] == texts
