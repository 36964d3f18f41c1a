"""Reference SQL (DuckDB dialect) for the audience steps.

Each constant states, over the input tables registered as views under their
own names, what the query of the same name in :mod:`reachwise.plans.audiences`
returns. They are written from the rules, not from the Spark code, and the
tests compare the two. Money is handled in integer cents where DuckDB would
otherwise divide decimals as doubles.
"""

# Exclusion flags over a population `p` of profile rows.
_FLAGS = """
  CASE WHEN active_flag <= 0 THEN 1 ELSE 0 END AS inactive,
  CASE WHEN marketable <> 'Y' OR digital_optin <> 'I' THEN 1 ELSE 0 END AS not_marketable,
  CASE WHEN first_name IS NULL OR email IS NULL THEN 1 ELSE 0 END AS missing_contact,
  CASE WHEN spam_optin = 'I' AND regulatory_optin IS NULL THEN 1 ELSE 0 END AS consent_gap,
  CASE WHEN credit_limit - balance <= 300 THEN 1 ELSE 0 END AS low_headroom,
  CASE WHEN spam_optin = 'I' AND regulatory_optin = 'I' THEN 1 ELSE 0 END AS double_optin
"""

EXCLUSION_FLAGS_SQL = f"SELECT account_id, {_FLAGS} FROM account_profile"

_SEASONAL_REASON = """
  CASE WHEN inactive = 1 THEN 'inactive' WHEN not_marketable = 1 THEN 'not_marketable'
       WHEN missing_contact = 1 THEN 'missing_contact' WHEN consent_gap = 1 THEN 'consent_gap'
       WHEN low_headroom = 1 THEN 'low_headroom' ELSE 'passed' END
"""

ACCOUNT_BASE_SQL = """
SELECT p.account_id, p.product, p.product_variant, p.active_flag, p.first_name, p.email,
       p.credit_limit, CAST(round(p.credit_limit, 0) AS DECIMAL(18,0)) AS credit_limit_rounded,
       p.balance, c.status, c.months_on_book, c.merchant, c.open_to_buy, p.marketable,
       p.digital_optin, p.regulatory_optin, p.spam_optin
FROM account_profile p LEFT JOIN card_accounts c USING (account_id)
WHERE p.product IN ('A', 'B', 'C')
"""

_SEASONAL_POP = f"""
seasonal_pop AS (
  SELECT b.*, {_SEASONAL_REASON} AS reason
  FROM ({ACCOUNT_BASE_SQL}) b
  JOIN (SELECT account_id, {_FLAGS} FROM account_profile) f USING (account_id)
)
"""

WATERFALL_REASON_SQL = f"WITH {_SEASONAL_POP} SELECT account_id, product, reason FROM seasonal_pop"

ELIGIBLE_BASE_SQL = f"""
WITH {_SEASONAL_POP}
SELECT account_id, product, product_variant, credit_limit_rounded, balance, merchant
FROM seasonal_pop WHERE reason = 'passed'
"""


def _waterfall(reason_sql: str, population: str, reasons: list[str]) -> str:
    steps = " UNION ALL ".join(f"SELECT {i + 1} AS step, '{r}' AS reason" for i, r in enumerate(reasons))
    return f"""
WITH pop AS (SELECT {reason_sql} AS reason FROM ({population}) x),
steps AS ({steps}),
counted AS (
  SELECT s.step, s.reason, count(p.reason) AS accounts
  FROM steps s LEFT JOIN pop p ON p.reason = s.reason GROUP BY s.step, s.reason
)
SELECT step, reason, CAST(accounts AS BIGINT) AS accounts,
       CAST(sum(accounts) OVER (ORDER BY step) AS BIGINT) AS running_total,
       CAST((SELECT count(*) FROM pop)
            - coalesce(sum(CASE WHEN reason <> 'passed' THEN accounts END)
                       OVER (ORDER BY step), 0) AS BIGINT) AS remaining,
       CAST((SELECT count(*) FROM pop) AS BIGINT) AS total
FROM counted
"""


SEASONAL_WATERFALL_REPORT_SQL = _waterfall(
    _SEASONAL_REASON, f"SELECT {_FLAGS} FROM account_profile WHERE product IN ('A','B','C')",
    ["inactive", "not_marketable", "missing_contact", "consent_gap", "low_headroom", "passed"])

_TRAVEL_REASON = """
  CASE WHEN inactive = 1 THEN 'inactive' WHEN not_marketable = 1 THEN 'not_marketable'
       WHEN missing_contact = 1 THEN 'missing_contact' WHEN low_headroom = 1 THEN 'low_headroom'
       ELSE 'passed' END
"""

TRAVEL_WATERFALL_REPORT_SQL = _waterfall(
    _TRAVEL_REASON, f"SELECT {_FLAGS} FROM account_profile WHERE product = 'D'",
    ["inactive", "not_marketable", "missing_contact", "low_headroom", "passed"])

_BUYERS_330_2023 = """
SELECT DISTINCT account_id FROM card_txns
WHERE txn_type = 'SCH' AND business_unit = 330 AND txn_date BETWEEN DATE '2023-01-01' AND DATE '2023-12-31'
"""

TRANSACTOR_FLAG_SQL = f"""
SELECT p.account_id, CASE WHEN b.account_id IS NULL THEN 1 ELSE 0 END AS non_transactor
FROM account_profile p LEFT JOIN ({_BUYERS_330_2023}) b USING (account_id)
WHERE p.product = 'D'
"""

_RATE_POP = f"""
SELECT p.account_id, {_FLAGS}, CASE WHEN b.account_id IS NULL THEN 1 ELSE 0 END AS non_transactor
FROM account_profile p LEFT JOIN ({_BUYERS_330_2023}) b USING (account_id)
WHERE p.product = 'D' AND p.digital_optin = 'I' AND p.email_optin = 'I'
"""

_RATE_REASON = """
  CASE WHEN inactive = 1 THEN 'inactive' WHEN not_marketable = 1 THEN 'not_marketable'
       WHEN missing_contact = 1 THEN 'missing_contact' WHEN non_transactor = 1 THEN 'non_transactor'
       ELSE 'passed' END
"""

RATE_WATERFALL_REPORT_SQL = _waterfall(
    _RATE_REASON, _RATE_POP,
    ["inactive", "not_marketable", "missing_contact", "non_transactor", "passed"])

RISK_SUPPRESSION_SQL = f"""
SELECT x.account_id, r.grade
FROM ({_RATE_POP}) x LEFT JOIN risk_grades r USING (account_id)
WHERE ({_RATE_REASON}) = 'passed' AND r.grade IS NOT NULL AND r.grade NOT IN ('CR4', 'CR5')
"""

EXCLUSION_FLAG_COMBINATIONS_SQL = f"""
SELECT inactive, not_marketable, missing_contact, consent_gap, low_headroom, double_optin,
       count(*) AS accounts
FROM (SELECT {_FLAGS} FROM account_profile WHERE product IN ('A', 'B', 'C'))
GROUP BY ALL
"""

PARTNER_SEGMENT_SQL = f"""
SELECT account_id, product, merchant,
  CASE WHEN product = 'A' THEN 'RP_A' WHEN product = 'B' THEN 'RP_B'
       WHEN product = 'C' AND merchant IN ('Fernhill Home', 'FERNHILL HOME LTD') THEN 'RP_C_PARTNER'
       WHEN product = 'C' THEN 'RP_C_OTHER' END AS partner_segment
FROM ({ACCOUNT_BASE_SQL})
"""

COMBINE_SCORES_SQL = """
SELECT DISTINCT account_id, product, score_month, p_over, p_under, p_less, p_inactive
FROM model_scores WHERE score_month = '2022Nov' AND product IN ('A', 'B', 'C')
"""

RANK_BY_SCORES_SQL = f"""
SELECT account_id, product, p_over, p_under, p_less, p_inactive,
       CAST(rank() OVER (ORDER BY p_over DESC NULLS LAST, p_under DESC NULLS LAST,
                         p_less DESC NULLS LAST, p_inactive DESC NULLS LAST) AS BIGINT) AS score_rank
FROM ({COMBINE_SCORES_SQL})
"""

SEASONAL_SPEND_BASELINE_SQL = """
WITH t AS (
  SELECT DISTINCT * FROM card_txns
  WHERE txn_type = 'SCH' AND amount > 0 AND business_unit IN (160, 161, 450, 550)
    AND txn_date BETWEEN DATE '2023-04-01' AND DATE '2023-09-30'
), g AS (
  SELECT account_id, business_unit, sum(CAST(round(amount * 100) AS BIGINT)) AS cents,
         count(*) AS txns, count(DISTINCT strftime(txn_date, '%Y%m')) AS months
  FROM t GROUP BY 1, 2
)
SELECT account_id, business_unit, CAST(cents / 100 AS DECIMAL(18,2)) AS spend,
       CAST(txns AS BIGINT) AS txns, CAST(months AS BIGINT) AS active_months,
       CAST(((2 * cents + months) // (2 * months)) / 100 AS DECIMAL(18,2)) AS avg_monthly
FROM g
"""

TRAVEL_PERIOD_SPEND_SQL = """
WITH t AS (
  SELECT DISTINCT * FROM card_txns
  WHERE txn_type = 'SCH' AND amount > 0 AND business_unit = 330
    AND txn_date BETWEEN DATE '2022-04-01' AND DATE '2023-03-30'
), m AS (
  SELECT account_id, strftime(txn_date, '%Y%m') AS mk,
         sum(CAST(round(amount * 100) AS BIGINT)) AS cents,
         sum(CASE WHEN international = 1 THEN CAST(round(amount * 100) AS BIGINT) END) AS icents
  FROM t GROUP BY 1, 2
), q AS (
  SELECT account_id,
    CASE WHEN mk BETWEEN '202204' AND '202206' THEN 1 WHEN mk BETWEEN '202207' AND '202209' THEN 2
         WHEN mk BETWEEN '202210' AND '202212' THEN 3 WHEN mk BETWEEN '202301' AND '202303' THEN 4 END AS qn,
    cents, icents FROM m
), a AS (
  SELECT account_id,
    sum(cents) AS all_c, count(*) AS all_m, sum(icents) AS int_c, count(icents) AS int_m,
    sum(CASE WHEN qn = 1 THEN icents END) AS c1, count(CASE WHEN qn = 1 THEN icents END) AS m1,
    sum(CASE WHEN qn = 2 THEN icents END) AS c2, count(CASE WHEN qn = 2 THEN icents END) AS m2,
    sum(CASE WHEN qn = 3 THEN icents END) AS c3, count(CASE WHEN qn = 3 THEN icents END) AS m3,
    sum(CASE WHEN qn = 4 THEN icents END) AS c4, count(CASE WHEN qn = 4 THEN icents END) AS m4
  FROM q GROUP BY 1
), r AS (
  SELECT account_id, all_c, all_m, int_c, int_m,
    CASE WHEN m1 > 0 THEN (2 * c1 + m1) // (2 * m1) ELSE 0 END AS q1c,
    CASE WHEN m2 > 0 THEN (2 * c2 + m2) // (2 * m2) ELSE 0 END AS q2c,
    CASE WHEN m3 > 0 THEN (2 * c3 + m3) // (2 * m3) ELSE 0 END AS q3c,
    CASE WHEN m4 > 0 THEN (2 * c4 + m4) // (2 * m4) ELSE 0 END AS q4c
  FROM a
)
SELECT account_id,
  CAST(q1c / 100 AS DECIMAL(18,2)) AS q1, CAST(q2c / 100 AS DECIMAL(18,2)) AS q2,
  CAST(q3c / 100 AS DECIMAL(18,2)) AS q3, CAST(q4c / 100 AS DECIMAL(18,2)) AS q4,
  CAST(((2 * (q1c + q2c + q3c + q4c) + 4) // 8) / 100 AS DECIMAL(18,2)) AS quarter_mean,
  CAST(((2 * all_c + all_m) // (2 * all_m)) / 100 AS DECIMAL(18,2)) AS overall_avg,
  CASE WHEN int_m > 0 THEN CAST(((2 * int_c + int_m) // (2 * int_m)) / 100 AS DECIMAL(18,2)) END AS intl_avg
FROM r
"""

ENRICH_TRANSACTIONS_SQL = """
SELECT txn_id, account_id, txn_date, txn_type, amount, strftime(txn_date, '%Y%m') AS month_key,
  CAST(txn_date - DATE '2023-03-30' AS INTEGER) AS days_from_end,
  coalesce(category, 'UNKNOWN') AS category, coalesce(merchant_name, txn_type) AS merchant,
  CASE WHEN international = 1 THEN 'International' WHEN international = 0 THEN 'Domestic'
       ELSE 'Unknown' END AS region,
  CASE WHEN entry_mode = 'CARDNOTPRESENT_ONLINE' THEN 'Y' WHEN entry_mode IS NULL THEN 'UNKNOWN'
       ELSE entry_mode END AS online,
  CASE WHEN entry_mode IS NULL OR international IS NULL THEN 'Unknown'
       WHEN entry_mode = 'CARDNOTPRESENT_ONLINE' AND international = 1 THEN 'Y' ELSE 'N' END AS intl_online,
  CASE WHEN entry_mode IS NULL OR international IS NULL THEN 'Unknown'
       WHEN entry_mode <> 'CARDNOTPRESENT_ONLINE' AND international = 1 THEN 'Y' ELSE 'N' END AS intl_other,
  CASE WHEN wallet_type IS NULL THEN 0 ELSE 1 END AS wallet,
  CASE WHEN strftime(txn_date, '%Y%m') BETWEEN '202204' AND '202206' THEN 'Q1'
       WHEN strftime(txn_date, '%Y%m') BETWEEN '202207' AND '202209' THEN 'Q2'
       WHEN strftime(txn_date, '%Y%m') BETWEEN '202210' AND '202212' THEN 'Q3'
       WHEN strftime(txn_date, '%Y%m') BETWEEN '202301' AND '202303' THEN 'Q4' END AS quarter
FROM (SELECT DISTINCT * FROM card_txns
      WHERE txn_date BETWEEN DATE '2022-04-01' AND DATE '2023-03-30')
"""

MONTHLY_SPEND_SUMMARY_SQL = f"""
SELECT account_id, month_key, region, online, any_value(quarter) AS quarter,
       CAST(sum(amount) AS DECIMAL(18,2)) AS spend, count(*) AS txns,
       CAST(sum(CASE WHEN region = 'International' THEN amount ELSE 0 END) AS DECIMAL(18,2)) AS intl_spend
FROM ({ENRICH_TRANSACTIONS_SQL.replace('SELECT txn_id, account_id', 'SELECT business_unit, txn_id, account_id', 1)})
WHERE txn_type = 'SCH' AND amount > 0 AND business_unit = 330
GROUP BY account_id, month_key, region, online
"""

_SEASONAL_TIERED = f"""
WITH {_SEASONAL_POP},
base AS (SELECT account_id, avg_monthly AS a, business_unit FROM ({SEASONAL_SPEND_BASELINE_SQL})),
sc AS (SELECT account_id, p_over, p_under, p_less, p_inactive FROM ({COMBINE_SCORES_SQL})),
tiered AS (
  SELECT e.account_id, e.product, e.product_variant, e.credit_limit_rounded, e.merchant,
         b.business_unit, b.a AS avg_monthly, s.p_over, s.p_under, s.p_less, s.p_inactive,
    CASE WHEN b.a >= 2000 OR s.p_over >= 0.85 THEN '1.SPEND_MORE_OVER'
         WHEN (b.a > 1000 AND b.a < 2000) OR s.p_under >= 0.80 THEN '2.SPEND_MORE_UNDER'
         WHEN (b.a > 0 AND b.a <= 1000) OR s.p_less >= 0.80 THEN '3.SPEND_LESS'
         WHEN b.a IS NULL OR b.a <= 0 OR s.p_inactive >= 0.70 THEN '4.SPEND_INACTIVE' END AS tier
  FROM seasonal_pop e LEFT JOIN base b USING (account_id) LEFT JOIN sc s USING (account_id)
  WHERE e.reason = 'passed'
),
targeted AS (
  SELECT *,
    CAST(coalesce(avg_monthly, 0) + CASE tier WHEN '1.SPEND_MORE_OVER' THEN 2000
         WHEN '2.SPEND_MORE_UNDER' THEN 1000 ELSE 500 END AS DECIMAL(18,2)) AS raw_target,
    CASE tier WHEN '3.SPEND_LESS' THEN 50 ELSE 100 END AS offer
  FROM tiered WHERE tier <> '4.SPEND_INACTIVE'
),
capped AS (
  SELECT *, CAST(ceil(raw_target / 100) * 100 AS DECIMAL(18,2)) AS target FROM targeted
),
flagged AS (
  SELECT *, CASE WHEN target > credit_limit_rounded THEN 'over_limit'
                 WHEN target > 6000 THEN 'over_cap' END AS cap_flag,
         CAST(CASE WHEN target > 6000 THEN 6000 ELSE target END AS DECIMAL(18,2)) AS capped_target
  FROM capped
)
"""

SEASONAL_TIER_SQL = f"""{_SEASONAL_TIERED}
SELECT account_id, business_unit, avg_monthly, p_over, p_under, p_less, p_inactive, tier FROM tiered
"""

SPEND_TARGET_SQL = f"""{_SEASONAL_TIERED}
SELECT account_id, business_unit, tier, raw_target, target, offer FROM capped
"""

CAP_TARGET_SQL = f"""{_SEASONAL_TIERED}
SELECT account_id, business_unit, target, credit_limit_rounded, cap_flag, capped_target FROM flagged
"""

TARGET_BAND_SQL = f"""{_SEASONAL_TIERED}
SELECT account_id, business_unit, capped_target,
  CASE WHEN capped_target <= 1000 THEN '$1000'
       WHEN capped_target > 1000 AND capped_target < 1200 THEN '$1001-$1199'
       WHEN capped_target >= 1200 AND capped_target < 1500 THEN '$1200-$1499'
       WHEN capped_target >= 1500 AND capped_target <= 1999 THEN '$1500-$2000'
       WHEN capped_target >= 2000 AND capped_target <= 3000 THEN '$2001-$3000'
       WHEN capped_target > 3000 AND capped_target <= 4000 THEN '$3001-$4000'
       WHEN capped_target > 4000 AND capped_target <= 6000 THEN '$4001-$6000'
       WHEN capped_target > 6000 THEN '$6000+' END AS band
FROM flagged
"""


def _draw(salt: str, key_sql: str) -> str:
    """The salted 60-bit draw, as the Spark code computes it."""
    return f"('0x' || substr(md5('{salt}:' || {key_sql}), 1, 15))::BIGINT"


_SEASONAL_KEY = "concat_ws('|', coalesce(account_id, ''), coalesce(CAST(business_unit AS VARCHAR), ''))"
_SEASONAL_ORDER = ("account_id NULLS FIRST, business_unit NULLS FIRST, p_over NULLS FIRST, "
                   "p_under NULLS FIRST, p_less NULLS FIRST, p_inactive NULLS FIRST")

STRATIFIED_HOLDOUT_SQL = f"""{_SEASONAL_TIERED},
ranked AS (
  SELECT account_id, business_unit, tier,
    row_number() OVER (PARTITION BY tier ORDER BY {_draw('seasonal23:holdout', _SEASONAL_KEY)},
                       {_SEASONAL_ORDER}) AS rn,
    count(*) OVER (PARTITION BY tier) AS n
  FROM flagged
)
SELECT account_id, business_unit, tier,
       CASE WHEN rn <= floor(CAST(n AS DECIMAL(20,0)) * 0.1) THEN 'Y' ELSE 'N' END AS control_group
FROM ranked
"""

SPLIT_ARMS_SQL = f"""{_SEASONAL_TIERED},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY product ORDER BY
              {_draw('seasonal23:arm', _SEASONAL_KEY)}, {_SEASONAL_ORDER}) AS rn,
         count(*) OVER (PARTITION BY product) AS n
  FROM tiered
)
SELECT account_id, business_unit, product, tier,
  CASE WHEN rn <= floor(CAST(n AS DECIMAL(20,0)) * 0.5) THEN 'SCH'
       WHEN product = 'A' THEN 'RP_A' WHEN product = 'B' THEN 'RP_B'
       WHEN product = 'C' AND merchant IN ('Fernhill Home', 'FERNHILL HOME LTD') THEN 'RP_C_PARTNER'
       WHEN product = 'C' THEN 'RP_C_OTHER' END AS segment
FROM ranked
"""

_TRAVEL_TIERED = f"""
WITH pop AS (
  SELECT account_id, product, product_variant,
         CAST(round(credit_limit, 0) AS DECIMAL(18,0)) AS credit_limit_rounded, {_FLAGS}
  FROM account_profile WHERE product = 'D'
),
ps AS (SELECT account_id, quarter_mean FROM ({TRAVEL_PERIOD_SPEND_SQL})),
sc AS (SELECT DISTINCT account_id, p_over, p_under, p_less, p_inactive
       FROM model_scores WHERE score_month = '2023May' AND product = 'D')
SELECT p.account_id, ps.quarter_mean, sc.p_over, sc.p_under, sc.p_less, sc.p_inactive,
  CASE WHEN ps.quarter_mean >= 2000 OR sc.p_over >= 0.80 THEN '1.TRAVEL_HIGH'
       WHEN (ps.quarter_mean > 1001 AND ps.quarter_mean < 2000) OR sc.p_under >= 0.80 THEN '2.TRAVEL_MID'
       WHEN (ps.quarter_mean > 0 AND ps.quarter_mean < 1000) OR sc.p_less >= 0.70 THEN '3.TRAVEL_LOW'
       WHEN ps.quarter_mean IS NULL OR ps.quarter_mean = 0 OR sc.p_inactive >= 0.70 THEN '4.TRAVEL_NONE'
  END AS tier
FROM pop p LEFT JOIN ps USING (account_id) LEFT JOIN sc USING (account_id)
WHERE ({_TRAVEL_REASON}) = 'passed'
"""

TRAVEL_TIER_SQL = _TRAVEL_TIERED

NESTED_SPLIT_SQL = f"""
WITH s AS ({RISK_SUPPRESSION_SQL}),
r AS (
  SELECT account_id, grade,
    row_number() OVER (ORDER BY {_draw('rate24:arm', 'account_id')}, account_id) AS r1,
    row_number() OVER (ORDER BY {_draw('rate24:arm2', 'account_id')}, account_id) AS r2,
    count(*) OVER () AS n
  FROM s
)
SELECT account_id, grade,
  CASE WHEN r1 <= floor(CAST(n AS DECIMAL(20,0)) * 0.5) THEN 'LOW_RATE'
       WHEN r2 <= floor(CAST(n AS DECIMAL(20,0)) * 0.5) THEN 'IFP_3M' ELSE 'IFP_6M' END AS arm
FROM r
"""

STAMP_CAMPAIGN_SQL = f"""
SELECT account_id AS customer_id, 'D' AS product, CAST(NULL AS VARCHAR) AS product_variant, arm,
       grade AS tier, CAST(NULL AS DECIMAL(18,2)) AS target, CAST(NULL AS INTEGER) AS offer,
       CAST(7001 AS BIGINT) AS campaign_id, 'EDM' AS channel, DATE '2024-02-27' AS expiry_date,
       DATE '2024-02-26' AS campaign_start, DATE '2024-03-25' AS campaign_end, '' AS offer_activated
FROM ({NESTED_SPLIT_SQL})
"""

AUDIENCE_WATERFALL_BY_PRODUCT_SQL = f"""
WITH pop AS (SELECT product, {_SEASONAL_REASON} AS reason
             FROM (SELECT product, {_FLAGS} FROM account_profile WHERE product IN ('A','B','C'))),
steps AS (SELECT * FROM (VALUES (1, 'inactive'), (2, 'not_marketable'), (3, 'missing_contact'),
                                (4, 'consent_gap'), (5, 'low_headroom'), (6, 'passed')) v(step, reason)),
grid AS (SELECT p.product, s.step, s.reason FROM (SELECT DISTINCT product FROM pop) p, steps s),
counted AS (
  SELECT g.product, g.step, g.reason, count(p.reason) AS accounts
  FROM grid g LEFT JOIN pop p ON p.product = g.product AND p.reason = g.reason
  GROUP BY g.product, g.step, g.reason
)
SELECT product, step, reason, CAST(accounts AS BIGINT) AS accounts,
  CAST(sum(accounts) OVER (PARTITION BY product ORDER BY step) AS BIGINT) AS running_total,
  CAST(sum(accounts) OVER (PARTITION BY product)
       - coalesce(sum(CASE WHEN reason <> 'passed' THEN accounts END)
                  OVER (PARTITION BY product ORDER BY step), 0) AS BIGINT) AS remaining,
  CAST(sum(accounts) OVER (PARTITION BY product) AS BIGINT) AS total
FROM counted
"""

SEASONAL_TARGET_PROFILE_SQL = f"""{_SEASONAL_TIERED}
SELECT tier, count(*) AS rows, count(*) - count(raw_target) AS raw_nulls, min(raw_target) AS raw_min,
       max(raw_target) AS raw_max, count(*) - count(capped_target) AS capped_nulls,
       min(capped_target) AS capped_min, max(capped_target) AS capped_max
FROM flagged GROUP BY tier
"""
