"""Reference SQL of the onboarding histories: written day by day, unlike the jobs."""

from __future__ import annotations

from reachwise.plans.onboarding_sql import FIRST_MILESTONES_SQL, ONBOARDING_COHORT_SQL

_NAMES = ("wallet", "app_link", "activation", "sch", "rf", "repay", "stmt_pref")

ONBOARDING_STATUS_PERIODS_SQL = """
WITH days AS (
  SELECT DISTINCT account_id, app_linked, CAST(unnest(generate_series(CAST(opened_at AS DATE), DATE '2024-01-31', INTERVAL 1 DAY)) AS DATE) AS day,
    card_activated = 1 AS active, CAST(activated_at AS DATE) AS active_on
  FROM card_accounts WHERE product IN ('A', 'B', 'C', 'D') AND CAST(opened_at AS DATE) BETWEEN '2023-08-07' AND '2024-01-31'
), used AS (
  SELECT account_id, day,
    bool_or(txn_type IN ('SCH', 'RF', 'CASH')) AS card_used, bool_or(txn_type = 'SCH') AS sch, bool_or(txn_type = 'PAYMENT') AS paid
  FROM days JOIN card_txns USING (account_id) WHERE CAST(posted_at AS DATE) <= day GROUP BY ALL
), enrolled AS (
  SELECT DISTINCT account_id, day FROM days JOIN wallet_enrolments w USING (account_id)
  WHERE w.active = 'Y' AND wallet_type IN ('TapPhone', 'WristPay', 'RingPay', 'BandPay', 'PocketPay')
    AND (enrolled_at IS NULL OR CAST(enrolled_at AS DATE) <= day)
), flags AS (
  SELECT account_id, day, app_linked,
    CASE WHEN d.active AND (active_on IS NULL OR active_on <= day) THEN 'Y' ELSE 'N' END AS card_activated,
    CASE WHEN e.day IS NOT NULL THEN 'Y' ELSE 'N' END AS wallet, CASE WHEN card_used THEN 'Y' ELSE 'N' END AS card_used,
    CASE WHEN sch THEN 'Y' ELSE 'N' END AS scheme_purchase, CASE WHEN paid THEN 'Y' ELSE 'N' END AS statement_paid
  FROM days d LEFT JOIN used USING (account_id, day) LEFT JOIN enrolled e USING (account_id, day)
), islands AS (
  SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY day)
    - row_number() OVER (PARTITION BY account_id, card_activated, wallet, card_used, scheme_purchase, statement_paid ORDER BY day) AS island
  FROM flags
)
SELECT account_id, min(day) AS valid_from, max(day) AS valid_to, app_linked, card_activated, wallet, card_used, scheme_purchase, statement_paid,
  (coalesce(app_linked = 'Y', false)::INT + (card_activated = 'Y')::INT + (card_used = 'Y')::INT + (statement_paid = 'Y')::INT)::INT AS tasks_done
FROM islands GROUP BY account_id, island, app_linked, card_activated, wallet, card_used, scheme_purchase, statement_paid
"""

MILESTONE_SURVIVAL_SQL = f"""
WITH firsts AS ({FIRST_MILESTONES_SQL}), cohort AS ({ONBOARDING_COHORT_SQL}),
long AS ({' UNION ALL '.join(f"SELECT '{n}' AS milestone, account_id, open_date, {n}_date AS d FROM firsts" for n in _NAMES)}),
durations AS (
  SELECT milestone, product, coalesce(d <= DATE '2024-01-31', false) AS hit,
    greatest(CASE WHEN d <= DATE '2024-01-31' THEN d ELSE DATE '2024-01-31' END - l.open_date, 0)::INT AS day
  FROM long l JOIN cohort c USING (account_id) WHERE l.open_date <= '2024-01-31'
), points AS (
  SELECT milestone, product, day, count(*) AS reached FROM durations WHERE hit GROUP BY ALL
), risks AS (
  SELECT p.*, (SELECT count(*) FROM durations d WHERE d.milestone = p.milestone AND d.product = p.product AND d.day >= p.day) AS at_risk
  FROM points p
)
SELECT milestone, product, day, at_risk, reached,
  (SELECT 1 - product(1 - q.reached / q.at_risk) FROM risks q
   WHERE q.milestone = r.milestone AND q.product = r.product AND q.day <= r.day) AS share
FROM risks r
"""
