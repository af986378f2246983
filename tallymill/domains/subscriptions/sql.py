"""DuckDB reference queries that the tests use to verify the subscription jobs' results."""

from tallymill.functions.sql import mean, month_ends, truncate_to_month, percent

_BASE_CTES = """
WITH plans(plan_id, plan_name, price) AS (
    VALUES (0, 'trial', CAST(0 AS DECIMAL(18,2))), (1, 'basic monthly', 9.90), (2, 'pro monthly', 19.90),
           (3, 'pro annual', 199.00), (4, 'churn', NULL)
), changes AS (
    SELECT *, CAST(row_number() OVER history AS INTEGER) AS step,
           lead(plan_id) OVER history AS next_plan_id, lead(start_date) OVER history AS next_date,
           lag(plan_id) OVER history AS previous_plan_id, lag(start_date) OVER history AS previous_date
    FROM (SELECT DISTINCT * FROM subscriptions WHERE COLUMNS(*) IS NOT NULL) LEFT JOIN plans USING (plan_id)
    WINDOW history AS (PARTITION BY customer_id ORDER BY start_date, plan_id)
), upgrades AS (
    SELECT annual.start_date - trial.start_date AS gap
    FROM changes trial JOIN changes annual USING (customer_id) WHERE trial.plan_id = 0 AND annual.plan_id = 3
)"""

_PLAN_MIX_SELECT = f"""
SELECT plan_id, plan_name, count(*) AS customers,
       CAST({percent("count(*)", "(SELECT count(*) FROM chosen)", 1)} AS DECIMAL(9,1)) AS share_percent
FROM chosen GROUP BY plan_id, plan_name"""

CHURN_REPORT = f"""{_BASE_CTES}, counts AS (
    SELECT count(DISTINCT customer_id) AS customers, count(DISTINCT customer_id) FILTER (plan_id = 4) AS churned,
           count(*) FILTER (plan_id = 4 AND step = 2) AS churned_after_trial,
           count(*) FILTER (plan_id = 3 AND year(start_date) = 2020) AS annual_starts
    FROM changes
)
SELECT customers, churned, CAST({percent("churned", "customers", 1)} AS DECIMAL(9,1)) AS churn_percent,
       churned_after_trial, {percent("churned_after_trial", "customers", 0)} AS after_trial_percent, annual_starts,
       (SELECT {mean("gap", 0)} FROM upgrades) AS days_to_annual
FROM counts"""


def _cutoff_date_sql(cutoff_plan_ids: str) -> str:
    return f"""coalesce((
        SELECT min(n.start_date) FROM changes n
        WHERE n.customer_id = c.customer_id AND n.step > c.step AND n.plan_id IN ({cutoff_plan_ids})
          AND year(n.start_date) = 2020
    ), DATE '2020-12-31')"""


BILLING_PERIODS = f"""{_BASE_CTES}
SELECT customer_id, plan_id, plan_name, start_date, {_cutoff_date_sql("1, 2, 3")} AS cutoff_date,
       {_cutoff_date_sql("1, 2, 3, 4")} AS churn_aware_cutoff, price AS amount
FROM changes c WHERE plan_id IN (1, 2, 3) AND year(start_date) = 2020"""

PAYMENT_SCHEDULE = f"""{_BASE_CTES},
months AS (SELECT CAST(n AS INTEGER) AS n FROM range(0, 360) AS t(n)),
previous_dues AS (
    SELECT customer_id, step, min(CAST(previous_date + to_months(n) AS DATE)) AS next_due
    FROM changes JOIN months ON previous_date + to_months(n) >= start_date GROUP BY customer_id, step
), dues AS (
    SELECT *, CAST(if(plan_id = 3 AND previous_plan_id = 2, next_due, start_date) + to_months(n) AS DATE) AS due
    FROM changes LEFT JOIN previous_dues USING (customer_id, step)
    JOIN months ON plan_id IN (1, 2) OR (plan_id = 3 AND n % 12 = 0)
)
SELECT customer_id, plan_id, due AS payment_date,
       CAST(price - if(n = 0 AND previous_plan_id = 1 AND plan_id > 1 AND next_due <> start_date, 9.90, 0)
            AS DECIMAL(18,2)) AS amount,
       CAST(row_number() OVER (PARTITION BY customer_id ORDER BY due) AS INTEGER) AS payment_order
FROM dues WHERE year(due) = 2020 AND (next_date IS NULL OR due < next_date)"""

JOURNEY = f"""{_BASE_CTES}
SELECT customer_id, step, plan_id, plan_name, price, start_date, next_plan_id,
       CAST(next_date - start_date AS INTEGER) AS days_on_plan
FROM changes"""

MONTHLY_STARTS = f"""{_BASE_CTES}
SELECT {truncate_to_month("start_date")} AS month_start, monthname(start_date) AS month_name, plan_id, count(*) AS starts,
       (SELECT count(*) FROM changes later WHERE later.plan_id = c.plan_id AND year(later.start_date) > 2020)
           AS starts_after_2020
FROM changes c GROUP BY 1, 2, 3"""

POST_TRIAL_MIX = (
    f"{_BASE_CTES}, chosen AS (SELECT * FROM changes WHERE step = 2) {_PLAN_MIX_SELECT}"
)

PLAN_SNAPSHOT = f"""{_BASE_CTES}, chosen AS (
    SELECT * FROM changes WHERE year(start_date) <= 2020 AND (next_date IS NULL OR year(next_date) > 2020)
) {_PLAN_MIX_SELECT}"""

DAYS_TO_ANNUAL_BUCKETS = f"""{_BASE_CTES}
SELECT bucket_end, concat(bucket_end - 29, '-', bucket_end) AS bucket_label, count(*) AS pairs,
       {mean("gap", 0)} AS mean_days
FROM (SELECT gap, CAST(ceil(gap / 30) * 30 AS INTEGER) AS bucket_end FROM upgrades) GROUP BY bucket_end"""

PLAN_SWITCHES = f"""{_BASE_CTES}
SELECT plan_id AS from_plan_id, next_plan_id AS to_plan_id, count(DISTINCT customer_id) AS customers
FROM changes WHERE year(start_date) = 2020 AND next_plan_id IS NOT NULL GROUP BY 1, 2"""

MONTHLY_PLAN_BASE = f"""{_BASE_CTES}, held AS (
    SELECT month_end, customer_id, arg_max(plan_id, step) AS now,
           arg_max(plan_id, step) FILTER (start_date < {truncate_to_month("month_end")}) AS earlier
    FROM {month_ends(2020)} JOIN changes ON start_date <= month_end GROUP BY month_end, customer_id
)
SELECT month_end, plan_id, count(*) FILTER (now = plan_id) AS customers,
       count(*) FILTER (earlier IS DISTINCT FROM plan_id) AS gained, count(*) FILTER (now <> plan_id) AS lost
FROM held JOIN (SELECT DISTINCT plan_id FROM changes) ON plan_id IN (now, earlier) GROUP BY month_end, plan_id"""

COHORT_RETENTION = f"""{_BASE_CTES}, held AS (
    SELECT month_end, {truncate_to_month("min(start_date)")} AS cohort_month, arg_max(plan_id, step) IN (1, 2, 3) AS pays
    FROM {month_ends(2020)} JOIN changes ON start_date <= month_end GROUP BY month_end, customer_id
)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month_end) AS INTEGER) AS months_since_start,
       count(*) AS customers, count(*) FILTER (pays) AS paying,
       {percent("count(*) FILTER (pays)", "count(*)")} AS paying_percent
FROM held GROUP BY 1, 2"""
