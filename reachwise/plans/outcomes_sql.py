"""DuckDB reference SQL of the outcome, reconciliation and source-test jobs."""

CAMPAIGN_OUTCOMES_SQL = """
WITH a AS (SELECT DISTINCT customer_id, campaign_id, segment, target, control_group, campaign_start,
                  campaign_end FROM campaign_attributes),
x AS (SELECT DISTINCT ON (txn_id) txn_id, account_id, txn_date, amount FROM (
        SELECT txn_id, account_id, txn_date, amount, txn_type FROM card_txns UNION ALL
        SELECT txn_id, account_id, txn_date, amount, txn_type FROM followup_txns)
      WHERE txn_type = 'SCH' AND amount > 0),
s AS (SELECT a.*,
  coalesce((SELECT sum(amount) FROM x WHERE account_id = customer_id
            AND txn_date BETWEEN campaign_start AND campaign_end), 0)::DECIMAL(18,2) AS spend_to_date,
  coalesce((SELECT sum(amount) FROM x WHERE account_id = customer_id
            AND txn_date > campaign_end AND txn_date <= campaign_end + 30), 0)::DECIMAL(18,2) AS spend_post30,
  coalesce((SELECT sum(amount) FROM x WHERE account_id = customer_id
            AND txn_date > campaign_end AND txn_date <= campaign_end + 60), 0)::DECIMAL(18,2) AS spend_post60,
  coalesce((SELECT sum(amount) FROM x WHERE account_id = customer_id
            AND txn_date > campaign_end AND txn_date <= campaign_end + 90), 0)::DECIMAL(18,2) AS spend_post90,
  EXISTS (SELECT 1 FROM contact_history h WHERE h.customer_id = a.customer_id AND channel = 'EMAIL'
          AND opened_at::DATE BETWEEN campaign_start AND campaign_end) AS opened,
  EXISTS (SELECT 1 FROM contact_history h WHERE h.customer_id = a.customer_id
          AND activated_at::DATE BETWEEN campaign_start AND campaign_end) AS activated
  FROM a)
SELECT * EXCLUDE (opened, activated),
  CASE WHEN spend_to_date > 0 THEN 'Y' ELSE 'N' END AS spent,
  CASE WHEN spend_to_date >= target THEN 'Y' ELSE 'N' END AS spend_qualified,
  CASE WHEN opened THEN 'Y' ELSE 'N' END AS email_opened,
  CASE WHEN activated THEN 'Y' ELSE 'N' END AS offer_activated,
  CASE WHEN activated AND spend_to_date >= target THEN 'Y' ELSE 'N' END AS offer_qualified
FROM s
"""

DELIVERY_RECONCILIATION_SQL = """
WITH a AS (SELECT DISTINCT customer_id, campaign_id, control_group, campaign_start, campaign_end
           FROM campaign_attributes WHERE NOT starts_with(customer_id, 'TEST')),
o AS (SELECT campaign_id, control_group, CASE
  WHEN EXISTS (SELECT 1 FROM contact_history h WHERE h.customer_id = a.customer_id AND bounced_at IS NULL
               AND sent_at::DATE BETWEEN campaign_start AND campaign_end) THEN 'reached'
  WHEN EXISTS (SELECT 1 FROM contact_history h WHERE h.customer_id = a.customer_id
               AND sent_at::DATE BETWEEN campaign_start AND campaign_end) THEN 'bounced'
  WHEN EXISTS (SELECT 1 FROM contact_history h WHERE h.customer_id = a.customer_id AND sent_at IS NULL
               AND skipped_at::DATE BETWEEN campaign_start AND campaign_end) THEN 'skipped'
  ELSE 'not_contacted' END AS outcome FROM a)
SELECT campaign_id, control_group, outcome, count(*) AS customers,
       count(*) / sum(count(*)) OVER (PARTITION BY campaign_id, control_group) AS share
FROM o GROUP BY 1, 2, 3
"""

SOURCE_TESTS_SQL = """
WITH r AS (
SELECT 'txn_repeated' AS test, count(*) - count(DISTINCT txn_id) AS failing FROM card_txns UNION ALL
SELECT 'txn_type', count(*) FROM card_txns
  WHERE txn_type NOT IN ('SCH', 'RF', 'PAYMENT', 'CASH', 'INTEREST', 'FEE') UNION ALL
SELECT 'txn_account', count(*) FROM card_txns WHERE account_id NOT IN (SELECT account_id FROM card_accounts) UNION ALL
SELECT 'profile_card', count(*) FROM account_profile
  WHERE account_id NOT IN (SELECT account_id FROM card_accounts) UNION ALL
SELECT 'score_product', count(*) FROM model_scores m WHERE NOT EXISTS (SELECT 1 FROM account_profile p
  WHERE p.account_id = m.account_id AND p.product = m.product) UNION ALL
SELECT 'event_campaign', count(*) FROM message_events
  WHERE campaign_id NOT IN (SELECT campaign_id FROM campaign_launches) UNION ALL
SELECT 'campaign_name', count(*) FROM campaign_launches WHERE campaign_id IN (
  SELECT campaign_id FROM campaign_launches GROUP BY 1 HAVING count(DISTINCT campaign_name) > 1) UNION ALL
SELECT 'case_account', count(*) FROM service_cases WHERE account_ref IS NULL
  OR right(account_ref, 16) NOT IN (SELECT account_id FROM account_profile) UNION ALL
SELECT 'activation_date', count(*) FROM card_accounts WHERE card_activated = 1 AND activated_at IS NULL UNION ALL
SELECT 'wallet_date', count(*) FROM wallet_enrolments w JOIN card_accounts c USING (account_id)
  WHERE w.enrolled_at::DATE < c.opened_at::DATE)
SELECT test, failing, failing = 0 AS passed FROM r
"""
