"""Maintained tables fed by a file stream built in the test (made-up events)."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from reachwise import presets as P
from reachwise.sources.schemas import CARD_TXNS, MESSAGE_EVENTS, TABLES
from reachwise.streaming import maintained, rewards


def rows_for(schema, dicts):
    return [tuple(d.get(f.name) for f in schema.fields) for d in dicts]


def deliver(spark, folder, name, schema, dicts):
    spark.createDataFrame(rows_for(schema, dicts), schema).coalesce(1).write.parquet(
        os.path.join(folder, name))


def events_stream(spark, folder):
    return (spark.readStream.schema(MESSAGE_EVENTS).option("maxFilesPerTrigger", 1)
            .parquet(os.path.join(folder, "*")))


def test_late_event_lowers_first_date_and_can_remove_the_row(spark, tmp_path):
    ts = dt.datetime.fromisoformat
    src, changes, cp = str(tmp_path / "src"), str(tmp_path / "changes"), str(tmp_path / "cp")
    launches = spark.createDataFrame(rows_for(TABLES["campaign_launches"], [dict(
        campaign_id=8001, campaign_name="OB_W23_Day3_Welcome_EDM", strategy="Onboarding Journey",
        program="Welcome23", status="C", launch_type="S")]), TABLES["campaign_launches"])
    open_event = dict(event_id=1, customer_id="c1", campaign_id=8001, event_kind="OPEN",
                      captured_at=ts("2023-08-20T09:00:00"), loaded_at=ts("2023-08-20T10:00:00"))
    deliver(spark, src, "0001", MESSAGE_EVENTS, [open_event, open_event])   # repeated delivery
    maintained.start_first_touch_funnel(events_stream(spark, src), launches, P.FUNNEL, changes,
                                        cp).awaitTermination()
    first = maintained.first_touch_funnel_table(spark, changes, launches, P.FUNNEL).collect()
    assert [(r.customer_id, r.stage, r.first_date) for r in first] == [
        ("c1", "2. open", dt.date(2023, 8, 20))]
    late = dict(open_event, event_id=2, captured_at=ts("2023-08-05T09:00:00"),
                loaded_at=ts("2023-08-25T10:00:00"))
    deliver(spark, src, "0002", MESSAGE_EVENTS, [late])
    maintained.start_first_touch_funnel(events_stream(spark, src), launches, P.FUNNEL, changes,
                                        cp).awaitTermination()
    assert maintained.first_touch_funnel_table(spark, changes, launches, P.FUNNEL).count() == 0


def test_late_posting_updates_its_own_month(spark, tmp_path):
    src, changes, cp = str(tmp_path / "src"), str(tmp_path / "changes"), str(tmp_path / "cp")

    def txn(i, date, posted, amount):
        return dict(txn_id=i, account_id="0000000000000001", txn_date=dt.date.fromisoformat(date),
                    posted_at=dt.datetime.fromisoformat(posted), txn_type="SCH",
                    amount=Decimal(amount), business_unit=330)

    deliver(spark, src, "0001", CARD_TXNS, [txn(1, "2023-05-10", "2023-05-11T08:00:00", "10.00")])
    deliver(spark, src, "0002", CARD_TXNS, [txn(2, "2023-05-20", "2023-06-30T08:00:00", "5.00"),
                                            txn(2, "2023-05-20", "2023-06-30T08:00:00", "5.00"),
                                            txn(3, "2023-06-02", "2023-06-30T09:00:00", "7.00")])
    stream = (spark.readStream.schema(CARD_TXNS).option("maxFilesPerTrigger", 1)
              .parquet(os.path.join(src, "*")))
    maintained.start_monthly_spend(stream, changes + "-posted", changes, cp).awaitTermination()
    got = sorted(tuple(r) for r in maintained.monthly_spend_table(spark, changes).collect())
    assert got == [("0000000000000001", "202305", Decimal("15.00"), 2),
                   ("0000000000000001", "202306", Decimal("7.00"), 1)]


def test_postings_in_any_order_all_count(spark, tmp_path):
    src, changes, cp = str(tmp_path / "src"), str(tmp_path / "changes"), str(tmp_path / "cp")
    stream = lambda: spark.readStream.schema(CARD_TXNS).option("maxFilesPerTrigger", 1).parquet(os.path.join(src, "*"))
    for n, (txn, day) in enumerate([(1, 30), (2, 1), (1, 30), (3, 12)]):  # the third is a copy
        deliver(spark, src, f"{n:04d}", CARD_TXNS, [dict(
            txn_id=txn, account_id="0000000000000001", txn_date=dt.date(2023, 5, 1), txn_type="SCH",
            posted_at=dt.datetime(2023, 6, day), amount=Decimal("10.00"), business_unit=330)])
        maintained.start_monthly_spend(stream(), changes + "-posted", changes, cp).awaitTermination()
    assert [tuple(r) for r in maintained.monthly_spend_table(spark, changes).collect()] == [
        ("0000000000000001", "202305", Decimal("30.00"), 3)]


def test_rewards_are_revised_by_late_postings_and_granted_once(spark, tmp_path):
    src, days, grants, cp = (str(tmp_path / x) for x in ("src", "days", "grants", "cp"))
    date, ts = dt.date.fromisoformat, dt.datetime.fromisoformat
    account, start, end = "0000000000000001", date("2023-11-01"), date("2023-11-30")
    attributes = spark.createDataFrame(rows_for(TABLES["campaign_attributes"], [
        dict(customer_id=c, campaign_id=5001, offer=50, target=Decimal("100.00"), campaign_start=start, campaign_end=end, control_group=g)
        for c, g in ((account, "N"), (account, "N"), ("0000000000000002", "N"), ("0000000000000003", "Y"), ("TEST_1", "N"))]),
        TABLES["campaign_attributes"])
    contacts = spark.createDataFrame(rows_for(TABLES["contact_history"], [
        dict(customer_id=account, campaign_id=9, activated_at=ts(at)) for at in ("2023-10-30T09:00:00", "2023-11-05T09:00:00")]),
        TABLES["contact_history"])
    offers = rewards.reward_offers(attributes, contacts)

    def post(name, *txns):
        deliver(spark, src, name, CARD_TXNS, [dict(
            txn_id=i, account_id=account, txn_date=date(day), posted_at=ts("2023-12-01T08:00:00"), txn_type="SCH",
            amount=Decimal(amount), business_unit=330) for i, day, amount in txns])
        stream = spark.readStream.schema(CARD_TXNS).option("maxFilesPerTrigger", 1).parquet(os.path.join(src, "*"))
        rewards.start_reward_tracking(stream, offers, days, grants, cp).awaitTermination()
        return {r.customer_id: tuple(r)[6:] for r in rewards.reward_table(spark, offers, days, grants).collect()}

    unspent = (Decimal("0.00"), None, None, None, 0)
    first = post("0001", (1, "2023-11-20", "60.00"), (1, "2023-11-20", "60.00"), (2, "2023-12-01", "90.00"), (3, "2023-11-20", "-5.00"))
    assert first == {account: (Decimal("60.00"), None, date("2023-11-05"), None, 0), "0000000000000002": unspent}
    second = post("0002", (1, "2023-11-20", "60.00"), (4, "2023-11-25", "40.00"))
    assert second[account] == (Decimal("100.00"), date("2023-11-25"), date("2023-11-05"), date("2023-11-25"), 50)
    third = post("0003", (5, "2023-11-02", "70.00"))
    assert third[account] == (Decimal("170.00"), date("2023-11-20"), date("2023-11-05"), date("2023-11-20"), 50)
    assert spark.read.parquet(grants).count() == 1


def test_reward_batches_save_nothing_for_each_shuffle_partition(spark, tmp_path):
    src, counted, grants, cp = (str(tmp_path / x) for x in ("src", "counted", "grants", "cp"))
    day = dt.date(2023, 11, 5)
    offers = spark.createDataFrame([("a", 5001, 50, Decimal("9.00"), day, day, day)],
                                   "customer_id string, campaign_id long, offer int, target decimal(18,2), campaign_start date, campaign_end date, activated_on date")
    deliver(spark, src, "0001", CARD_TXNS, [dict(txn_id=i, account_id=a, txn_date=day, txn_type="SCH", amount=Decimal("5.00"))
                                            for i, a in ((1, "a"), (2, "a"), (2, "a"), (3, "b"))])
    stream = spark.readStream.schema(CARD_TXNS).parquet(os.path.join(src, "*"))
    rewards.start_reward_tracking(stream, offers, counted, grants, cp).awaitTermination()
    assert [(r.spend, r.reward) for r in rewards.reward_table(spark, offers, counted, grants).collect()] == [(Decimal("10.00"), 50)]
    assert not os.path.exists(os.path.join(cp, "state"))


def test_funnel_keeps_the_earliest_date_without_saved_state(spark, tmp_path):
    src, changes, cp, snaps = (str(tmp_path / x) for x in ("src", "changes", "cp", "snaps"))
    launches = spark.createDataFrame(rows_for(TABLES["campaign_launches"], [dict(
        campaign_id=8001, campaign_name="OB_W23_Day3_Welcome_EDM", strategy="Onboarding Journey",
        program="Welcome23", status="C", launch_type="S")]), TABLES["campaign_launches"])
    for n, day in enumerate((20, 15, 25)):
        deliver(spark, src, f"{n:04d}", MESSAGE_EVENTS, [dict(
            event_id=n, customer_id="c1", campaign_id=8001, event_kind="OPEN", captured_at=dt.datetime(2023, 8, day))])
        maintained.start_first_touch_funnel(events_stream(spark, src), launches, P.FUNNEL, changes, cp).awaitTermination()
        if n == 1:
            maintained.compact(spark, changes, maintained.KEY_FUNNEL, snaps)
    for kept in (None, snaps):
        rows = maintained.first_touch_funnel_table(spark, changes, launches, P.FUNNEL, kept).collect()
        assert [r.first_date for r in rows] == [dt.date(2023, 8, 15)]
    assert not os.path.exists(os.path.join(cp, "state"))
