"""Engagement: campaign names, launch selection, funnels and campaign reports."""

from __future__ import annotations

from collections.abc import Sequence
import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reachwise.functions.columns import first_true, token
from reachwise.presets import FunnelPreset, LaunchSelection, ReportPreset


def campaign_type(name: str | Column = "campaign_name") -> Column:
    """Lower-cased last '_' token of the campaign name."""
    return F.lower(token(name, -1))


def campaign_group(name: str | Column = "campaign_name") -> Column:
    """First and second '_' tokens joined by '-'."""
    return F.concat(token(name, 1), F.lit("-"), token(name, 2))


def onboarding_group(name: str | Column = "campaign_name") -> Column:
    """Tokens 3-6 as 't3_t4 t5 t6' with trailing blanks removed."""
    return F.rtrim(F.concat(token(name, 3), F.lit("_"), token(name, 4), F.lit(" "),
                            token(name, 5), F.lit(" "), token(name, 6)))


def parse_campaign_name(df: DataFrame, name: str = "campaign_name") -> DataFrame:
    """Add campaign_type, campaign_group and onboarding_group from the name."""
    return df.withColumns({"campaign_type": campaign_type(name),
                           "campaign_group": campaign_group(name),
                           "onboarding_group": onboarding_group(name)})


def accepted_launches(launches: DataFrame, strategy: str, program: str,
                      statuses: Sequence[str], launch_types: Sequence[str]) -> DataFrame:
    return launches.where((F.col("strategy") == strategy) & (F.col("program") == program)
                          & F.col("status").isin(list(statuses))
                          & F.col("launch_type").isin(list(launch_types)))


def select_campaigns(launches: DataFrame, sel: LaunchSelection) -> DataFrame:
    """Campaigns of a strategy and programme whose latest accepted launch date
    falls in the window (an earlier launch inside it does not count)."""
    rows = accepted_launches(launches, sel.strategy, sel.program, sel.statuses, sel.launch_types)
    if sel.group is not None:
        rows = rows.where(campaign_group() == sel.group)
    latest = (rows.groupBy("campaign_id", "campaign_name")
              .agg(F.max(F.to_date("completed_at")).alias("launch_date")))
    if sel.window is not None:
        lo, hi = sel.window
        latest = latest.where(F.col("launch_date").between(F.lit(lo), F.lit(hi)))
    return latest.select("campaign_id", "campaign_name", "launch_date",
                         campaign_type().alias("campaign_type"),
                         campaign_group().alias("campaign_group"))


def funnel_campaigns(launches: DataFrame, preset: FunnelPreset) -> DataFrame:
    """Distinct accepted onboarding campaigns with their onboarding group."""
    rows = accepted_launches(launches, preset.strategy, preset.program, preset.statuses,
                             preset.launch_types)
    return rows.select("campaign_id", "campaign_name",
                       onboarding_group().alias("onboarding_group")).distinct()


def funnel_stages(preset: FunnelPreset) -> Column:
    """Array of every stage an event reaches; a click can reach several."""
    kind = F.col("event_kind")
    base = first_true([(kind == k, label) for k, label in preset.kind_stages])
    extra = [F.when((kind == "CLICK") & F.col(c).like(pattern), F.lit(label))
             for c, pattern, label in preset.click_stages]
    return F.filter(F.array(base, *extra), lambda s: s.isNotNull())


def not_test(customer: str, pattern: str) -> Column:
    """Keep real customers: drop NULL ids and ids matching the test pattern."""
    return F.col(customer).isNotNull() & ~F.col(customer).like(pattern)


def funnel_first_touch(events: DataFrame, campaigns: DataFrame, preset: FunnelPreset) -> DataFrame:
    """Earliest event date per (customer, campaign, stage), before the date cut.

    Events of selected campaigns are kept by a semi join on the campaign id;
    each event explodes into the stages it reaches, and the minimum date per
    key is a partial aggregate, so repeated and late deliveries are absorbed
    without ever gathering one customer's events in one place.
    """
    ids = campaigns.select("campaign_id").distinct()
    kept = (events.where(not_test("customer_id", preset.test_pattern))
            .join(ids, "campaign_id", "left_semi"))
    staged = kept.select("customer_id", "campaign_id",
                         F.to_date("captured_at").alias("event_date"),
                         F.explode(funnel_stages(preset)).alias("stage"))
    return (staged.groupBy("customer_id", "campaign_id", "stage")
            .agg(F.min("event_date").alias("first_date")))


def first_touch_funnel(events: DataFrame, launches: DataFrame, preset: FunnelPreset) -> DataFrame:
    """First date per customer, campaign and stage on or after the cut date,
    with the campaign's names and onboarding groups (two names, two rows).

    The date cut applies after the minimum, so a customer whose first event
    falls before the cut has no row for that stage.
    """
    campaigns = funnel_campaigns(launches, preset)
    firsts = funnel_first_touch(events, campaigns, preset)
    kept = firsts.where(F.col("first_date") >= F.lit(preset.since))
    return kept.join(campaigns, "campaign_id").select(
        "customer_id", "first_date", "campaign_id", "stage", "campaign_name",
        F.col("onboarding_group").alias("campaign_group"))


def stage_events(contacts: DataFrame, email_stages: Sequence[tuple[str, str]],
                 sms_stages: Sequence[tuple[str, str]],
                 overrides: Sequence[tuple[str, str]] = ()) -> DataFrame:
    """Wide contact records to one dated event per non-NULL timestamp.

    A single ``inline`` over an array of (stage, time) pairs replaces the
    per-channel unpivots and their union: one pass over the contacts, NULL
    times dropped after the explode.
    """
    relabel = dict(overrides)
    is_email = F.col("channel") == "EMAIL"
    is_sms = F.col("channel") == "SMS"
    pairs = []
    for column, label in email_stages:
        pairs.append(F.struct(F.when(is_email, F.lit(relabel.get(label, label))).alias("stage"),
                              F.col(column).alias("_at")))
    for column, label in sms_stages:
        pairs.append(F.struct(F.when(is_sms, F.lit(relabel.get(label, label))).alias("stage"),
                              F.col(column).alias("_at")))
    exploded = contacts.select("customer_id", "campaign_id", "campaign_name", "control_group",
                               F.inline(F.array(*pairs)))
    return (exploded.where(F.col("stage").isNotNull() & F.col("_at").isNotNull())
            .select("customer_id", "campaign_id", "campaign_name",
                    campaign_type().alias("campaign_type"),
                    campaign_group().alias("campaign_group"),
                    "control_group", "stage", F.to_date("_at").alias("event_date")))


def contacted_customers(contacts: DataFrame, email_stages: Sequence[tuple[str, str]],
                        sms_stages: Sequence[tuple[str, str]]) -> DataFrame:
    """Customers with at least one stage event, told from the wide records without unpivoting."""
    dated = lambda stages: F.coalesce(*[F.col(column) for column, _ in stages]).isNotNull()
    return contacts.where(((F.col("channel") == "EMAIL") & dated(email_stages))
                          | ((F.col("channel") == "SMS") & dated(sms_stages))).select("customer_id").distinct()


def select_contacts(contacts: DataFrame, strategy: str, program: str,
                    send_window: tuple[dt.date, dt.date] | None) -> DataFrame:
    """Contacts of one strategy and programme, optionally by send date.

    Filtering on the send date loses skipped contacts that were never sent.
    """
    rows = contacts.where((F.col("strategy") == strategy) & (F.col("program") == program))
    if send_window is not None:
        lo, hi = send_window
        rows = rows.where(F.to_date("sent_at").between(F.lit(lo), F.lit(hi)))
    return rows


def offer_labels(attributes: DataFrame, campaign_ids: Sequence[int],
                 labels: Sequence[tuple[str, str]]) -> DataFrame:
    """Distinct (segment, offer) of the campaigns with a readable offer name."""
    label = first_true([(F.col("segment") == seg, name) for seg, name in labels])
    return (attributes.where(F.col("campaign_id").isin(list(campaign_ids)))
            .select("segment", "offer").distinct()
            .withColumn("threshold_name", label))


def drop_test_rows(df: DataFrame, key: str = "customer_id", pattern: str = "TEST%") -> DataFrame:
    """Remove seed rows (ids matching the pattern) and rows without an id."""
    return df.where(not_test(key, pattern))


ATTRIBUTE_COLUMNS = (
    "segment", "offer", "product", "product_variant", "campaign_start", "campaign_end",
    "spend_to_date", "spend_post30", "spend_post60", "spend_post90", "spent", "spend_qualified",
    "offer_activated", "email_opened", "offer_qualified", "control_group",
)


def attribute_engagement(attributes: DataFrame, events: DataFrame, campaign_ids: Sequence[int],
                         pattern: str = "TEST%", contacted: DataFrame | None = None) -> DataFrame:
    """Audience rows with their in-window events, plus silent control rows.

    An audience row keeps each event that falls inside its own campaign
    window; a control row with no event at all is kept once with empty event
    columns. Treatment rows without an in-window event vanish, and so do
    control rows whose events all fall outside the window, so the result is
    not an intent-to-treat population. Seeds and NULL ids are removed on both
    sides first.

    Written as an inner join with events on the streamed side (so adaptive
    execution can split a customer with very many events across tasks) plus
    an anti join against the distinct customers with events (a partial
    aggregate, never a gathered group) for the silent controls; together
    they equal a left join filtered to in-window events or silent controls.

    ``contacted`` holds the customers with events where the caller has them
    already; by default they are taken from the events.
    """
    attrs = drop_test_rows(attributes.where(F.col("campaign_id").isin(list(campaign_ids))),
                           pattern=pattern).drop("campaign_id")
    ev = drop_test_rows(events, pattern=pattern).select(
        "customer_id", "campaign_id", "campaign_name", "campaign_type", "campaign_group", "stage",
        "event_date")
    in_window = F.col("event_date").between(F.col("campaign_start"), F.col("campaign_end"))
    matched = ev.join(attrs, "customer_id").where(in_window)
    with_events = ev.select("customer_id").distinct() if contacted is None else contacted
    silent = (attrs.where(F.col("control_group") == "Y")
              .join(with_events, "customer_id", "left_anti")
              .withColumns({
                  "campaign_id": F.lit(None).cast("long"),
                  "campaign_name": F.lit(None).cast("string"),
                  "campaign_type": F.lit(None).cast("string"),
                  "campaign_group": F.lit(None).cast("string"),
                  "stage": F.lit(None).cast("string"),
                  "event_date": F.lit(None).cast("date"),
              }))
    both = matched.unionByName(silent)
    return both.withColumn("days_to_action", F.datediff(F.col("event_date"), F.col("campaign_start")))


def campaign_report(attributes: DataFrame, contacts: DataFrame, preset: ReportPreset,
                    email_stages, sms_stages, launches: DataFrame | None = None,
                    selection: LaunchSelection | None = None) -> DataFrame:
    """Audience attributes with in-window events, silent controls and labels."""
    if selection is not None:
        chosen = select_campaigns(launches, selection)
        contacts = contacts.join(chosen.select("campaign_id").distinct(), "campaign_id", "left_semi")
    else:
        contacts = select_contacts(contacts, preset.strategy, preset.program, preset.send_window)
    events = stage_events(contacts, email_stages, sms_stages, preset.stage_overrides)
    engaged = attribute_engagement(attributes, events, preset.campaign_ids,
                                   contacted=contacted_customers(contacts, email_stages, sms_stages))
    if preset.force_spend_qualified is not None:
        engaged = engaged.withColumn("spend_qualified", F.lit(preset.force_spend_qualified))
    labels = offer_labels(attributes, preset.campaign_ids, preset.labels).select(
        F.col("segment").alias("_label_segment"), "threshold_name")
    # One row per segment and offer of the campaigns, so its size is set by their design.
    labelled = engaged.join(F.broadcast(labels), F.col("segment") == F.col("_label_segment"), "left")
    cols = ["customer_id", "event_date", "stage", "campaign_id", "campaign_name"]
    if selection is not None:
        launch = chosen.select(F.col("campaign_id").alias("_l_id"),
                               F.col("campaign_name").alias("_l_name"), "launch_date")
        labelled = labelled.join(launch, (F.col("campaign_id") == F.col("_l_id"))
                                 & (F.col("campaign_name") == F.col("_l_name")), "left")
        cols.append("launch_date")
    cols += ["campaign_type", "campaign_group", *ATTRIBUTE_COLUMNS[:-1], "control_group",
             "days_to_action", "threshold_name"]
    return labelled.select(*cols)
