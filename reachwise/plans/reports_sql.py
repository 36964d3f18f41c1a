"""Reference SQL (DuckDB dialect) for the engagement reports and audits.

Each constant states what the query of the same name in
:mod:`reachwise.plans.reports` or :mod:`reachwise.plans.checks` returns over
the input tables registered as views under their own names.
"""

def _tok(n: int) -> str:
    return f"coalesce(string_split(campaign_name, '_')[{n}], '')"


_TYPE = "lower(coalesce(string_split(campaign_name, '_')[-1], ''))"
_GROUP = f"{_tok(1)} || '-' || {_tok(2)}"

PARSE_CAMPAIGN_NAME_SQL = f"""
SELECT campaign_name, {_TYPE} AS campaign_type, {_GROUP} AS campaign_group,
       rtrim({_tok(3)} || '_' || {_tok(4)} || ' ' || {_tok(5)} || ' ' || {_tok(6)}) AS onboarding_group
FROM (SELECT DISTINCT campaign_name FROM campaign_launches)
"""

SELECT_CAMPAIGNS_SQL = f"""
SELECT campaign_id, campaign_name, launch_date, {_TYPE} AS campaign_type, {_GROUP} AS campaign_group
FROM (
  SELECT campaign_id, campaign_name, max(CAST(completed_at AS DATE)) AS launch_date
  FROM campaign_launches
  WHERE strategy = 'Spend and Get' AND program = 'TravelQ23' AND status IN ('C', 'S')
    AND launch_type IN ('S', 'P', 'R') AND {_GROUP} = 'TQ23-SG'
  GROUP BY ALL
)
WHERE launch_date BETWEEN DATE '2023-07-04' AND DATE '2023-09-30'
"""


def _events(where: str, email_optout: str = "7. email opt_out", sms_optout: str = "8. sms opt_out") -> str:
    email = [("sent_at", "1. email sent"), ("skipped_at", "00. email skipped"),
             ("opened_at", "2. email open"), ("activated_at", "3. email activate"),
             ("bounced_at", "6. email bounce"), ("optout_at", email_optout)]
    sms = [("sent_at", "4. sms sent"), ("skipped_at", "01. sms skipped"),
           ("activated_at", "5. sms activate"), ("optout_at", sms_optout)]
    parts = []
    for channel, pairs in (("EMAIL", email), ("SMS", sms)):
        for col, label in pairs:
            parts.append(
                f"SELECT customer_id, campaign_id, campaign_name, {_TYPE} AS campaign_type, "
                f"{_GROUP} AS campaign_group, control_group, '{label}' AS stage, "
                f"CAST({col} AS DATE) AS event_date FROM contacts "
                f"WHERE channel = '{channel}' AND {col} IS NOT NULL")
    union = "\nUNION ALL ".join(parts)
    return f"contacts AS (SELECT * FROM contact_history WHERE {where}), events AS ({union})"


_SEASONAL_WHERE = ("strategy = 'Spend and Get' AND program = 'WinterBonus23' AND "
                   "CAST(sent_at AS DATE) BETWEEN DATE '2023-11-01' AND DATE '2023-11-30'")

CONTACT_EVENTS_SQL = f"WITH {_events(_SEASONAL_WHERE)} SELECT * FROM events"

OFFER_LABELS_SQL = """
SELECT segment, offer,
  CASE segment WHEN '1.SPEND_MORE_OVER' THEN 'A. Avg Mthly + $2,000'
    WHEN '2.SPEND_MORE_UNDER' THEN 'B. Avg Mthly + $1,000' WHEN '3.SPEND_LESS' THEN 'C. Avg Mthly + $500'
  END AS threshold_name
FROM (SELECT DISTINCT segment, offer FROM campaign_attributes WHERE campaign_id IN (5001, 5002, 5003))
"""

DROP_TEST_ROWS_SQL = """
SELECT customer_id, campaign_id, segment, control_group FROM campaign_attributes
WHERE customer_id IS NOT NULL AND customer_id NOT LIKE 'TEST%'
"""


def _engaged(campaign_ids: str) -> str:
    return f"""engaged AS (
  SELECT a.customer_id, e.campaign_id, e.campaign_name, e.campaign_type, e.campaign_group, e.stage,
         e.event_date, a.segment, a.offer, a.product, a.product_variant, a.campaign_start,
         a.campaign_end, a.spend_to_date, a.spend_post30, a.spend_post60, a.spend_post90, a.spent,
         a.spend_qualified, a.offer_activated, a.email_opened, a.offer_qualified, a.control_group,
         CAST(e.event_date - a.campaign_start AS INTEGER) AS days_to_action
  FROM (SELECT * FROM campaign_attributes WHERE campaign_id IN ({campaign_ids})
        AND customer_id IS NOT NULL AND customer_id NOT LIKE 'TEST%') a
  LEFT JOIN (SELECT * FROM events WHERE customer_id IS NOT NULL AND customer_id NOT LIKE 'TEST%') e
    ON a.customer_id = e.customer_id
  WHERE e.event_date BETWEEN a.campaign_start AND a.campaign_end
     OR (e.customer_id IS NULL AND a.control_group = 'Y')
)"""


ATTRIBUTE_ENGAGEMENT_SQL = f"""WITH {_events(_SEASONAL_WHERE)}, {_engaged('5001, 5002, 5003')}
SELECT customer_id, campaign_id, stage, event_date, segment, control_group, campaign_start,
       campaign_end, days_to_action FROM engaged
"""

SEASONAL_REPORT_SQL = f"""WITH {_events(_SEASONAL_WHERE)}, {_engaged('5001, 5002, 5003')},
labels AS ({OFFER_LABELS_SQL})
SELECT g.customer_id, g.event_date, g.stage, g.campaign_id, g.campaign_name, g.campaign_type,
  g.campaign_group, g.segment, g.offer, g.product, g.product_variant, g.campaign_start,
  g.campaign_end, g.spend_to_date, g.spend_post30, g.spend_post60, g.spend_post90, g.spent,
  g.spend_qualified, g.offer_activated, g.email_opened, g.offer_qualified, g.control_group,
  g.days_to_action, l.threshold_name
FROM engaged g LEFT JOIN labels l ON g.segment = l.segment
"""

_TRAVEL_LABELS = """
SELECT segment, offer,
  CASE segment WHEN '1.TRAVEL_HIGH' THEN 'A. Avg Mthly + $2,000' WHEN '2.TRAVEL_MID' THEN 'B. Avg Mthly + $1,500'
    WHEN '3.TRAVEL_LOW' THEN 'C. Avg Mthly + $1,200' WHEN '4.TRAVEL_NONE' THEN 'D. $1,000' END AS threshold_name
FROM (SELECT DISTINCT segment, offer FROM campaign_attributes WHERE campaign_id IN (6001))
"""

TRAVEL_REPORT_SQL = f"""WITH chosen AS ({SELECT_CAMPAIGNS_SQL}),
{_events('campaign_id IN (SELECT campaign_id FROM chosen)', '70. email opt_out', '71. sms opt_out')},
{_engaged('6001')}, labels AS ({_TRAVEL_LABELS})
SELECT g.customer_id, g.event_date, g.stage, g.campaign_id, g.campaign_name, c.launch_date,
  g.campaign_type, g.campaign_group, g.segment, g.offer, g.product, g.product_variant,
  g.campaign_start, g.campaign_end, g.spend_to_date, g.spend_post30, g.spend_post60, g.spend_post90,
  g.spent, g.spend_qualified, g.offer_activated, g.email_opened, g.offer_qualified, g.control_group,
  g.days_to_action, l.threshold_name
FROM engaged g LEFT JOIN labels l ON g.segment = l.segment
LEFT JOIN chosen c ON g.campaign_id = c.campaign_id AND g.campaign_name = c.campaign_name
"""

_RATE_WHERE = ("strategy = 'Rate Offer' AND program = 'RateTest24' AND "
               "CAST(sent_at AS DATE) BETWEEN DATE '2024-02-26' AND DATE '2024-03-25'")

_RATE_LABELS = """
SELECT segment, offer,
  CASE segment WHEN 'LOW_RATE' THEN 'Low purchase rate' WHEN 'IFP_3M' THEN '3 months interest free'
    WHEN 'IFP_6M' THEN '6 months interest free' END AS threshold_name
FROM (SELECT DISTINCT segment, offer FROM campaign_attributes WHERE campaign_id IN (7001))
"""

RATE_REPORT_SQL = f"""WITH {_events(_RATE_WHERE)}, {_engaged('7001')}, labels AS ({_RATE_LABELS})
SELECT g.customer_id, g.event_date, g.stage, g.campaign_id, g.campaign_name, g.campaign_type,
  g.campaign_group, g.segment, g.product, g.product_variant, g.campaign_start, g.campaign_end,
  g.spend_to_date, g.spend_post30, g.spend_post60, g.spend_post90, g.spent, 'N' AS spend_qualified,
  g.offer_activated, g.email_opened, g.offer_qualified, g.control_group, g.days_to_action,
  l.threshold_name
FROM engaged g LEFT JOIN labels l ON g.segment = l.segment
"""

REPORT_STAGE_COUNTS_SQL = f"""
SELECT campaign_id, stage, control_group, count(DISTINCT customer_id) AS customers, count(*) AS rows
FROM ({SEASONAL_REPORT_SQL}) GROUP BY campaign_id, stage, control_group
"""

HOLDOUT_SPEND_COMPARISON_SQL = """
SELECT campaign_id, segment, control_group, count(*) AS customers,
  avg(spend_post30)::DOUBLE AS mean_post30, avg(spend_post60)::DOUBLE AS mean_post60,
  avg(spend_post90)::DOUBLE AS mean_post90,
  (count(CASE WHEN spent = 'Y' THEN 1 END) / count(*))::DOUBLE AS spent_share
FROM (SELECT DISTINCT * FROM campaign_attributes
      WHERE customer_id IS NOT NULL AND customer_id NOT LIKE 'TEST%')
GROUP BY campaign_id, segment, control_group
"""

FREQUENCY_SQL = """
SELECT product, product_variant, count(*) AS rows, format('{:,}', count(*)) AS rows_text,
       (count(*) / sum(count(*)) OVER (PARTITION BY product))::DOUBLE AS share
FROM account_profile GROUP BY product, product_variant
"""

CROSSTAB_SQL = """
WITH p AS (SELECT DISTINCT product FROM account_profile WHERE product IS NOT NULL),
m AS (SELECT DISTINCT marketable FROM account_profile WHERE marketable IS NOT NULL),
c AS (SELECT product, marketable, count(*) AS n FROM account_profile GROUP BY ALL)
SELECT p.product, m.marketable, CAST(coalesce(c.n, 0) AS BIGINT) AS rows
FROM p, m LEFT JOIN c ON c.product = p.product AND c.marketable = m.marketable
"""

DUPLICATE_ROWS_SQL = """
SELECT txn_id, account_id, txn_date, amount, dupe_count FROM (
  SELECT txn_id, account_id, txn_date, amount, count(*) OVER (PARTITION BY txn_id) AS dupe_count
  FROM card_txns) WHERE dupe_count > 1
"""

PROFILE_SQL = """
SELECT 'amount' AS column_name, count(*) AS rows, count(*) - count(amount) AS nulls,
       CAST(min(amount) AS VARCHAR) AS min_value, CAST(max(amount) AS VARCHAR) AS max_value FROM card_txns
UNION ALL
SELECT 'txn_date', count(*), count(*) - count(txn_date), strftime(min(txn_date), '%Y-%m-%d'),
       strftime(max(txn_date), '%Y-%m-%d') FROM card_txns
UNION ALL
SELECT 'posted_at', count(*), count(*) - count(posted_at), strftime(min(posted_at), '%Y-%m-%d %H:%M:%S.%f'),
       strftime(max(posted_at), '%Y-%m-%d %H:%M:%S.%f') FROM card_txns
UNION ALL
SELECT 'international', count(*), count(*) - count(international), CAST(min(international) AS VARCHAR),
       CAST(max(international) AS VARCHAR) FROM card_txns
"""

LOAD_CARD_TXNS_SQL = """
SELECT DISTINCT * FROM card_txns
WHERE txn_id IS NOT NULL AND account_id IS NOT NULL AND txn_date IS NOT NULL
"""

LOAD_MESSAGE_EVENTS_SQL = """
SELECT DISTINCT * FROM message_events WHERE event_id IS NOT NULL AND customer_id IS NOT NULL
"""

HOLDOUT_LIFT_SQL = """
WITH a AS (SELECT DISTINCT * FROM campaign_attributes
           WHERE customer_id IS NOT NULL AND customer_id NOT LIKE 'TEST%'),
l AS (
  SELECT campaign_id, segment, control_group, 'spend_post30' AS spend_window, spend_post30::DOUBLE AS v FROM a
  UNION ALL SELECT campaign_id, segment, control_group, 'spend_post60', spend_post60::DOUBLE FROM a
  UNION ALL SELECT campaign_id, segment, control_group, 'spend_post90', spend_post90::DOUBLE FROM a
), g AS (
  SELECT campaign_id, segment, spend_window,
    count(CASE WHEN control_group = 'N' THEN 1 END) AS treatment_n,
    count(CASE WHEN control_group = 'Y' THEN 1 END) AS control_n,
    avg(CASE WHEN control_group = 'N' THEN v END) AS treatment_mean,
    avg(CASE WHEN control_group = 'Y' THEN v END) AS control_mean,
    var_samp(CASE WHEN control_group = 'N' THEN v END) AS vt,
    var_samp(CASE WHEN control_group = 'Y' THEN v END) AS vc
  FROM l WHERE v IS NOT NULL GROUP BY campaign_id, segment, spend_window
)
SELECT campaign_id, segment, spend_window, treatment_n, control_n, treatment_mean, control_mean,
  treatment_mean - control_mean AS lift, sqrt(vt / treatment_n + vc / control_n) AS std_error,
  CASE WHEN sqrt(vt / treatment_n + vc / control_n) > 0
       THEN (treatment_mean - control_mean) / sqrt(vt / treatment_n + vc / control_n) END AS z
FROM g
"""

REPORT_DAILY_ENGAGEMENT_SQL = f"""
SELECT campaign_id, stage, control_group, event_date, count(DISTINCT customer_id) AS customers
FROM ({SEASONAL_REPORT_SQL}) WHERE event_date IS NOT NULL
GROUP BY campaign_id, stage, control_group, event_date
"""
