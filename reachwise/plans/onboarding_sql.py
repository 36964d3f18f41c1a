"""Reference SQL (DuckDB dialect) for the onboarding models.

Each constant states what the query of the same name in
:mod:`reachwise.plans.onboarding` returns, over the input tables registered as
views under their own names; the tests compare the two.
"""

_COHORT = """
cohort AS (
  SELECT account_id, master_id, value_id, CAST(opened_at AS DATE) AS open_date, product,
         product_variant, CAST(DATE '2024-01-31' - CAST(opened_at AS DATE) AS INTEGER) AS days_on_book,
         CASE WHEN DATE '2024-01-31' - CAST(opened_at AS DATE) <= 60 THEN 'Y' ELSE 'N' END AS in_programme,
         CASE WHEN card_activated = 1 THEN 'Y' ELSE 'N' END AS card_activated,
         CASE WHEN direct_debit = 'Y' THEN 'Y' ELSE 'N' END AS direct_debit,
         CASE WHEN balance > 0 THEN 'Y' ELSE 'N' END AS amount_due,
         app_linked, open_to_buy, merchant, application_channel,
         CAST(activated_at AS DATE) AS activation_date
  FROM card_accounts
  WHERE product IN ('A', 'B', 'C', 'D') AND CAST(opened_at AS DATE) >= DATE '2023-08-07'
)"""

ONBOARDING_COHORT_SQL = f"""WITH {_COHORT}
SELECT account_id, master_id, value_id, open_date, product, product_variant, days_on_book,
       in_programme, card_activated, direct_debit, amount_due, app_linked, open_to_buy
FROM cohort
"""

_MERCHANT = """
merchants AS (
  SELECT account_id, merchant, replace(replace(merchant, 'NZ ', ''), ' NZ', '') AS originating_merchant,
         application_channel AS raw_channel
  FROM cohort
), normalized AS (
  SELECT account_id, merchant, originating_merchant,
    CASE WHEN originating_merchant IN ('Harbour Cycles', 'Kestrel Audio', 'Lumen Optics',
      'Marlow Furnishings', 'Northgate Pianos', 'Orchard Dental', 'Pebble Beds', 'Quarry Stoneworks',
      'Ridgeway Tyres', 'Saltmarsh Boats', 'Tamarind Travel', 'Umber Flooring', 'Vantage Hearing',
      'Willowbank Vets', 'Yarrow Kitchens', 'Zephyr Spas') THEN raw_channel ELSE 'Internet' END
      AS application_channel
  FROM merchants
)"""

NORMALIZE_MERCHANT_SQL = f"""WITH {_COHORT}, {_MERCHANT}
SELECT account_id, merchant, originating_merchant, application_channel FROM normalized
"""

_FLAGS = """
wallet AS (
  SELECT DISTINCT account_id FROM wallet_enrolments
  WHERE active = 'Y' AND wallet_type IN ('TapPhone', 'WristPay', 'RingPay', 'BandPay', 'PocketPay')
), use AS (SELECT DISTINCT account_id FROM card_txns WHERE txn_type IN ('SCH', 'RF', 'CASH')),
sch AS (SELECT DISTINCT account_id FROM card_txns WHERE txn_type = 'SCH'),
paid AS (SELECT DISTINCT account_id FROM card_txns WHERE txn_type = 'PAYMENT'),
flags AS (
  SELECT c.account_id,
    CASE WHEN w.account_id IS NULL THEN 'N' ELSE 'Y' END AS wallet,
    CASE WHEN u.account_id IS NULL THEN 'N' ELSE 'Y' END AS card_used,
    CASE WHEN s.account_id IS NULL THEN 'N' ELSE 'Y' END AS scheme_purchase,
    CASE WHEN p.account_id IS NULL THEN 'N' ELSE 'Y' END AS statement_paid,
    CAST((CASE WHEN c.app_linked = 'Y' THEN 1 ELSE 0 END) + (CASE WHEN c.card_activated = 'Y' THEN 1 ELSE 0 END)
       + (CASE WHEN u.account_id IS NULL THEN 0 ELSE 1 END)
       + (CASE WHEN p.account_id IS NULL THEN 0 ELSE 1 END) AS INTEGER) AS tasks_done
  FROM cohort c LEFT JOIN wallet w USING (account_id) LEFT JOIN use u USING (account_id)
  LEFT JOIN sch s USING (account_id) LEFT JOIN paid p USING (account_id)
)"""

ACTIVITY_FLAGS_SQL = f"""WITH {_COHORT}, {_FLAGS}
SELECT account_id, wallet, card_used, scheme_purchase, statement_paid FROM flags
"""

TASK_SCORE_SQL = f"""WITH {_COHORT}, {_FLAGS}
SELECT account_id, tasks_done FROM flags
"""

_HOLDOUT = "CASE WHEN ('0x' || substr(md5(account_id), 1, 15))::BIGINT % 100 < 10 THEN 'Y' ELSE 'N' END"

HASH_HOLDOUT_SQL = f"""WITH {_COHORT}
SELECT account_id, {_HOLDOUT} AS control_group FROM cohort
"""

_MILESTONES = """
t AS (SELECT DISTINCT * FROM card_txns),
m AS (
  SELECT c.account_id, c.open_date,
    (SELECT CAST(min(enrolled_at) AS DATE) FROM wallet_enrolments w
      WHERE w.account_id = c.account_id AND w.active = 'Y') AS wallet_date,
    (SELECT CAST(min(event_at) AS DATE) FROM app_link_events l
      WHERE l.account_id = c.account_id AND l.link_type = 'LINKED') AS app_link_date,
    c.activation_date,
    (SELECT min(txn_date) FROM t WHERE t.account_id = c.account_id AND t.txn_type = 'SCH') AS sch_date,
    (SELECT min(txn_date) FROM t WHERE t.account_id = c.account_id AND t.txn_type = 'RF') AS rf_date,
    (SELECT min(txn_date) FROM t WHERE t.account_id = c.account_id AND t.txn_type = 'PAYMENT') AS repay_date,
    (SELECT CAST(min(created_at) AS DATE) FROM service_cases s
      WHERE right(s.account_ref, 16) = c.account_id AND s.action_code = 'SCPR') AS stmt_pref_date
  FROM cohort c
), milestones AS (
  SELECT account_id, open_date,
    wallet_date, CAST(wallet_date - open_date AS INTEGER) AS days_to_wallet,
    app_link_date, CAST(app_link_date - open_date AS INTEGER) AS days_to_app_link,
    activation_date, CAST(activation_date - open_date AS INTEGER) AS days_to_activation,
    sch_date, CAST(sch_date - open_date AS INTEGER) AS days_to_sch,
    rf_date, CAST(rf_date - open_date AS INTEGER) AS days_to_rf,
    repay_date, CAST(repay_date - open_date AS INTEGER) AS days_to_repay,
    stmt_pref_date, CAST(stmt_pref_date - open_date AS INTEGER) AS days_to_stmt_pref
  FROM m
), totals AS (
  SELECT c.account_id,
    CAST(sum(CASE WHEN t.txn_type = 'SCH' THEN t.amount END) AS DECIMAL(18,2)) AS sch_amount,
    CAST(nullif(count(CASE WHEN t.txn_type = 'SCH' THEN 1 END), 0) AS BIGINT) AS sch_count,
    CAST(sum(CASE WHEN t.txn_type = 'RF' THEN t.amount END) AS DECIMAL(18,2)) AS rf_amount,
    CAST(nullif(count(CASE WHEN t.txn_type = 'RF' THEN 1 END), 0) AS BIGINT) AS rf_count
  FROM cohort c LEFT JOIN t USING (account_id) GROUP BY c.account_id
)"""

FIRST_MILESTONES_SQL = f"""WITH {_COHORT}, {_MILESTONES}
SELECT * FROM milestones
"""

ACTIVITY_TOTALS_SQL = f"""WITH {_COHORT}, {_MILESTONES}
SELECT * FROM totals
"""

_STATUS = f"""
status AS (
  SELECT c.account_id, c.master_id, c.value_id, c.open_date, c.product, c.product_variant,
    n.application_channel, n.originating_merchant, c.app_linked, c.open_to_buy, c.card_activated,
    c.direct_debit, c.amount_due, c.days_on_book, f.wallet, p.statement_pref,
    CASE WHEN p.onboarding_marketable = 'Y' THEN 'Y' ELSE 'N' END AS marketable,
    CASE WHEN p.serviceable = 'Y' THEN 'Y' ELSE 'N' END AS serviceable,
    p.cem_optout, f.card_used, f.scheme_purchase, f.statement_paid, f.tasks_done,
    {_HOLDOUT.replace('account_id', 'c.account_id')} AS control_group, c.in_programme
  FROM cohort c JOIN normalized n USING (account_id) JOIN flags f USING (account_id)
  LEFT JOIN account_profile p USING (account_id)
)"""

ONBOARDING_STATUS_SQL = f"""WITH {_COHORT}, {_MERCHANT}, {_FLAGS}, {_STATUS}
SELECT * EXCLUDE (in_programme) FROM status
"""

ONBOARDING_MILESTONES_SQL = f"""WITH {_COHORT}, {_MERCHANT}, {_FLAGS}, {_STATUS}, {_MILESTONES}
SELECT s.account_id, s.open_date, s.days_on_book, s.in_programme, s.product, s.product_variant,
  s.originating_merchant, s.application_channel, s.tasks_done,
  CASE WHEN s.control_group = 'Y' THEN 'Control' ELSE 'Treatment' END AS journey_group,
  m.wallet_date, m.days_to_wallet, m.app_link_date, m.days_to_app_link, m.activation_date,
  m.days_to_activation, m.sch_date, m.days_to_sch, m.rf_date, m.days_to_rf, m.repay_date,
  m.days_to_repay, m.stmt_pref_date, m.days_to_stmt_pref,
  t.sch_amount, t.sch_count, t.rf_amount, t.rf_count
FROM status s LEFT JOIN milestones m USING (account_id) LEFT JOIN totals t USING (account_id)
"""

_FUNNEL = """
campaigns AS (
  SELECT DISTINCT campaign_id, campaign_name,
    rtrim(coalesce(string_split(campaign_name, '_')[3], '') || '_' || coalesce(string_split(campaign_name, '_')[4], '')
          || ' ' || coalesce(string_split(campaign_name, '_')[5], '') || ' '
          || coalesce(string_split(campaign_name, '_')[6], '')) AS onboarding_group
  FROM campaign_launches
  WHERE strategy = 'Onboarding Journey' AND program = 'Welcome23' AND status IN ('C', 'S')
    AND launch_type IN ('S', 'P', 'R')
), ev AS (
  SELECT customer_id, campaign_id, CAST(captured_at AS DATE) AS d, event_kind, offer_name, offer_category
  FROM message_events
  WHERE customer_id IS NOT NULL AND customer_id NOT LIKE '%TEST%'
    AND campaign_id IN (SELECT campaign_id FROM campaigns)
), staged AS (
  SELECT customer_id, campaign_id, d, CASE event_kind WHEN 'SENT' THEN '1. sent' WHEN 'OPEN' THEN '2. open'
    WHEN 'CLICK' THEN '30. click' WHEN 'BOUNCE' THEN '5. bounce' WHEN 'OPTOUT' THEN '6. opt out'
    WHEN 'SKIPPED' THEN '7. skipped' END AS stage FROM ev
  UNION ALL SELECT customer_id, campaign_id, d, '31. get the app' FROM ev
    WHERE event_kind = 'CLICK' AND offer_name LIKE 'Get_the_app%'
  UNION ALL SELECT customer_id, campaign_id, d, '32. tell me more' FROM ev
    WHERE event_kind = 'CLICK' AND offer_name LIKE 'Tell_me_more%'
  UNION ALL SELECT customer_id, campaign_id, d, '33. find out more' FROM ev
    WHERE event_kind = 'CLICK' AND offer_name LIKE 'Find_out_more%'
  UNION ALL SELECT customer_id, campaign_id, d, '34. ways to pay' FROM ev
    WHERE event_kind = 'CLICK' AND offer_name LIKE 'Ways_to_pay%'
  UNION ALL SELECT customer_id, campaign_id, d, '35. pay bill' FROM ev
    WHERE event_kind = 'CLICK' AND offer_name LIKE 'Pay_Bill%'
  UNION ALL SELECT customer_id, campaign_id, d, '36. survey' FROM ev
    WHERE event_kind = 'CLICK' AND offer_category LIKE 'Survey%'
), firsts AS (
  SELECT customer_id, campaign_id, stage, min(d) AS first_date FROM staged
  WHERE stage IS NOT NULL GROUP BY ALL
), funnel AS (
  SELECT f.customer_id, f.first_date, f.campaign_id, f.stage, c.campaign_name,
         c.onboarding_group AS campaign_group
  FROM firsts f JOIN campaigns c USING (campaign_id)
  WHERE f.first_date >= DATE '2023-08-10'
)"""

ONBOARDING_FUNNEL_SQL = f"WITH {_FUNNEL} SELECT * FROM funnel"

JOURNEY_PATHS_SQL = f"""WITH {_FUNNEL.replace("CAST(captured_at AS DATE) AS d", "captured_at AS d")},
times AS (SELECT DISTINCT customer_id, campaign_id, stage, first_date AS t FROM funnel),
gaps AS (
  SELECT *, coalesce(t - lag(t) OVER w > INTERVAL 168 HOUR, false)::INT AS late FROM times
  WINDOW w AS (PARTITION BY customer_id, campaign_id ORDER BY t, stage)
), counted AS (
  SELECT *, sum(late) OVER (PARTITION BY customer_id, campaign_id ORDER BY t, stage) AS pauses FROM gaps
), paths AS (
  SELECT customer_id, campaign_id, string_agg(stage, ' > ' ORDER BY t, stage) AS path
  FROM counted WHERE pauses = 0 GROUP BY customer_id, campaign_id
)
SELECT campaign_id, path, count(*) AS customers, count(*) / sum(count(*)) OVER (PARTITION BY campaign_id) AS share
FROM paths GROUP BY campaign_id, path
"""

FUNNEL_STAGE_COUNTS_SQL = f"""WITH {_FUNNEL}
SELECT campaign_id, stage, count(DISTINCT customer_id) AS customers, min(first_date) AS earliest,
       max(first_date) AS latest
FROM funnel GROUP BY ALL
"""

_MILESTONE_NAMES = ("wallet", "app_link", "activation", "sch", "rf", "repay", "stmt_pref")

ONBOARDING_MILESTONE_RATES_SQL = f"""
WITH m AS ({ONBOARDING_MILESTONES_SQL}),
long AS ({' UNION ALL '.join(f"SELECT journey_group, '{n}' AS milestone, days_to_{n} AS d FROM m"
                              for n in _MILESTONE_NAMES)})
SELECT journey_group, milestone, count(*) AS accounts,
  count(CASE WHEN d <= 7 THEN 1 END) AS within_7, count(CASE WHEN d <= 30 THEN 1 END) AS within_30,
  count(CASE WHEN d <= 60 THEN 1 END) AS within_60,
  (count(CASE WHEN d <= 7 THEN 1 END) / count(*))::DOUBLE AS share_7,
  (count(CASE WHEN d <= 30 THEN 1 END) / count(*))::DOUBLE AS share_30,
  (count(CASE WHEN d <= 60 THEN 1 END) / count(*))::DOUBLE AS share_60
FROM long GROUP BY journey_group, milestone
"""

ONBOARDING_WEEKLY_COHORTS_SQL = f"""
WITH m AS ({ONBOARDING_MILESTONES_SQL})
SELECT CAST(date_trunc('week', open_date) AS DATE) AS open_week, journey_group, count(*) AS accounts,
  count(CASE WHEN days_to_activation <= 30 THEN 1 END) AS activated,
  count(CASE WHEN days_to_app_link <= 30 THEN 1 END) AS app_linked,
  count(CASE WHEN days_to_sch <= 30 THEN 1 END) AS purchased,
  count(CASE WHEN days_to_repay <= 30 THEN 1 END) AS repaid,
  (count(CASE WHEN days_to_activation <= 30 THEN 1 END) / count(*))::DOUBLE AS activated_share,
  (count(CASE WHEN days_to_app_link <= 30 THEN 1 END) / count(*))::DOUBLE AS app_linked_share,
  (count(CASE WHEN days_to_sch <= 30 THEN 1 END) / count(*))::DOUBLE AS purchased_share,
  (count(CASE WHEN days_to_repay <= 30 THEN 1 END) / count(*))::DOUBLE AS repaid_share
FROM m GROUP BY 1, 2
"""
