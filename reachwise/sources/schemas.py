"""Declared schemas of the campaign input tables.

Every job reads its inputs with these schemas instead of inferring them, so a
file with a drifted column type fails at read time rather than silently
changing a comparison or a sum further down the plan.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
SCORE = T.DecimalType(4, 2)
TS = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


S, I, L, D = T.StringType(), T.IntegerType(), T.LongType(), T.DateType()

ACCOUNT_PROFILE = _struct(
    ("account_id", S), ("product", S), ("product_variant", S), ("active_flag", I),
    ("first_name", S), ("last_name", S), ("email", S), ("credit_limit", MONEY),
    ("balance", MONEY), ("gender", S), ("statement_pref", S), ("marketable", S),
    ("digital_optin", S), ("regulatory_optin", S), ("spam_optin", S), ("email_optin", S),
    ("onboarding_marketable", S), ("serviceable", S), ("cem_optout", S), ("updated_at", TS),
)

CARD_ACCOUNTS = _struct(
    ("account_id", S), ("master_id", S), ("value_id", S), ("product", S),
    ("product_variant", S), ("status", S), ("months_on_book", I), ("balance", MONEY),
    ("open_to_buy", MONEY), ("opened_at", TS), ("merchant", S), ("application_channel", S),
    ("app_linked", S), ("direct_debit", S), ("card_activated", I), ("activated_at", TS),
    ("mobile_provisioned", S),
)

CARD_TXNS = _struct(
    ("txn_id", L), ("account_id", S), ("txn_date", D), ("posted_at", TS), ("txn_type", S),
    ("amount", MONEY), ("business_unit", I), ("international", I), ("entry_mode", S),
    ("category", S), ("merchant_name", S), ("wallet_type", S),
)

MODEL_SCORES = _struct(
    ("account_id", S), ("product", S), ("score_month", S), ("p_over", SCORE),
    ("p_under", SCORE), ("p_less", SCORE), ("p_inactive", SCORE), ("prediction_over", I),
    ("prediction_under", I), ("prediction_less", I), ("prediction_inactive", I),
)

RISK_GRADES = _struct(("account_id", S), ("grade", S), ("graded_on", D))

WALLET_ENROLMENTS = _struct(
    ("account_id", S), ("feed", S), ("wallet_type", S), ("active", S), ("enrolled_at", TS),
)

APP_LINK_EVENTS = _struct(("account_id", S), ("link_type", S), ("event_at", TS))

SERVICE_CASES = _struct(
    ("case_id", L), ("feed", S), ("account_ref", S), ("action_code", S), ("created_at", TS),
)

CAMPAIGN_LAUNCHES = _struct(
    ("campaign_id", L), ("campaign_name", S), ("strategy", S), ("program", S),
    ("status", S), ("launch_type", S), ("completed_at", TS),
)

MESSAGE_EVENTS = _struct(
    ("event_id", L), ("customer_id", S), ("campaign_id", L), ("event_kind", S),
    ("captured_at", TS), ("loaded_at", TS), ("offer_name", S), ("offer_category", S),
)

CONTACT_HISTORY = _struct(
    ("customer_id", S), ("channel", S), ("campaign_id", L), ("campaign_name", S),
    ("control_group", S), ("strategy", S), ("program", S), ("sent_at", TS),
    ("skipped_at", TS), ("opened_at", TS), ("activated_at", TS), ("bounced_at", TS),
    ("optout_at", TS),
)

CAMPAIGN_ATTRIBUTES = _struct(
    ("customer_id", S), ("campaign_id", L), ("product", S), ("product_variant", S),
    ("segment", S), ("offer", I), ("target", MONEY), ("campaign_start", D),
    ("campaign_end", D), ("control_group", S), ("spend_to_date", MONEY),
    ("spend_post30", MONEY), ("spend_post60", MONEY), ("spend_post90", MONEY),
    ("spent", S), ("spend_qualified", S), ("offer_activated", S), ("email_opened", S),
    ("offer_qualified", S),
)

FOLLOWUP_TXNS = T.StructType([f for f in CARD_TXNS.fields if f.name in (
    "txn_id", "account_id", "txn_date", "posted_at", "txn_type", "amount", "business_unit",
    "international")])

TABLES: dict[str, T.StructType] = {
    "account_profile": ACCOUNT_PROFILE,
    "card_accounts": CARD_ACCOUNTS,
    "card_txns": CARD_TXNS,
    "model_scores": MODEL_SCORES,
    "risk_grades": RISK_GRADES,
    "wallet_enrolments": WALLET_ENROLMENTS,
    "app_link_events": APP_LINK_EVENTS,
    "service_cases": SERVICE_CASES,
    "campaign_launches": CAMPAIGN_LAUNCHES,
    "message_events": MESSAGE_EVENTS,
    "contact_history": CONTACT_HISTORY,
    "campaign_attributes": CAMPAIGN_ATTRIBUTES,
    "followup_txns": FOLLOWUP_TXNS,
}
