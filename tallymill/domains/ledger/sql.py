"""DuckDB reference queries used by the tests to validate the ledger jobs."""

from tallymill.functions.sql import (
    mean,
    month_ends,
    truncate_to_month,
    percent,
    quantile,
    rounded_ratio,
)

_ALLOCATIONS_CTES = """
WITH allocations AS (
    SELECT n.*, r.title AS region_name,
           CAST(if(n.end_date = DATE '9999-12-31', NULL, n.end_date - n.start_date) AS INTEGER) AS days
    FROM customer_nodes n LEFT JOIN lookups r ON r.id = n.region_id AND r.kind = 'Region'
), ranked AS (
    SELECT *, percent_rank() OVER (PARTITION BY region_id ORDER BY days) AS percent_rank
    FROM allocations WHERE days IS NOT NULL AND region_name IS NOT NULL
)"""

MONTHLY_BALANCES = f"""
WITH booked AS (
    SELECT customer_id, txn_date, {truncate_to_month("txn_date")} AS month_start, lower(txn_type) AS txn_type,
           if(lower(txn_type) = 'deposit', 1, -1) * coalesce(txn_amount, 0) AS signed_amount
    FROM customer_transactions WHERE customer_id IS NOT NULL AND txn_date IS NOT NULL
), monthly AS (
    SELECT customer_id, month_start, count(*) AS txn_count, CAST(sum(signed_amount) AS BIGINT) AS net_amount,
           CAST(sum(sum(signed_amount)) OVER (PARTITION BY customer_id ORDER BY month_start) AS BIGINT)
               AS closing_balance
    FROM booked GROUP BY customer_id, month_start
)"""

_NODE_METRICS = f"""count(node_id) AS allocations, count(DISTINCT node_id) AS nodes,
       count(DISTINCT customer_id) AS customers, {mean("days", 0)} AS mean_days"""

NODE_REPORT = f"""{_ALLOCATIONS_CTES}
SELECT region_id, region_name, {_NODE_METRICS} FROM allocations WHERE region_name IS NOT NULL GROUP BY 1, 2
UNION ALL
SELECT NULL, NULL, {_NODE_METRICS} FROM allocations"""

REALLOCATION_QUANTILES = f"""{_ALLOCATIONS_CTES}
SELECT region_id, region_name, count(*) AS intervals, {quantile("days", 0.5)} AS p50, {quantile("days", 0.8)} AS p80,
       {quantile("days", 0.95)} AS p95
FROM ranked GROUP BY region_id, region_name"""

DURATION_PERCENT_RANK = f"""{_ALLOCATIONS_CTES}
SELECT region_id, region_name, days, count(*) AS intervals, percent_rank FROM ranked GROUP BY ALL"""

OUT_OF_RANGE_DATES = """
SELECT *, end_date = DATE '9999-12-31' AS still_open FROM customer_nodes WHERE year(end_date) <> 2020"""

TYPE_TOTALS = f"""
WITH typed AS (
    SELECT lower(txn_type) AS txn_type, customer_id, coalesce(txn_amount, 0) AS amount FROM customer_transactions
)
SELECT txn_type, count(*) AS txn_count, CAST(sum(amount) AS BIGINT) AS total_amount,
       count(DISTINCT customer_id) AS customers,
       {rounded_ratio("count(customer_id)", "count(DISTINCT customer_id)", 0)} AS mean_count,
       {rounded_ratio("sum(amount) FILTER (customer_id IS NOT NULL)", "count(DISTINCT customer_id)", 0)} AS mean_total
FROM typed GROUP BY txn_type"""

CLOSING_BALANCE = f"{MONTHLY_BALANCES} SELECT customer_id, month_start, net_amount, closing_balance FROM monthly"

ACTIVE_CUSTOMERS = f"""{MONTHLY_BALANCES}, active AS (
    SELECT month_start FROM booked GROUP BY customer_id, month_start
    HAVING count(*) FILTER (txn_type = 'deposit') > 1
       AND (count(*) FILTER (txn_type = 'purchase') = 1 OR count(*) FILTER (txn_type = 'withdrawal') = 1)
)
SELECT month_start, count(*) AS customers FROM active GROUP BY month_start"""

BALANCE_GROWTH = f"""{MONTHLY_BALANCES}, ends AS (
    SELECT arg_min(closing_balance, month_start) AS opening, arg_max(closing_balance, month_start) AS closing
    FROM monthly GROUP BY customer_id
), counts AS (
    SELECT count(*) AS customers,
           count(*) FILTER ({percent("closing - opening", "opening")} > 5) AS grown_signed,
           count(*) FILTER ({percent("closing - opening", "abs(opening)")} > 5) AS grown_absolute
    FROM ends
)
SELECT *, {percent("grown_signed", "customers")} AS percent_signed,
       {percent("grown_absolute", "customers")} AS percent_absolute
FROM counts"""

STORAGE_BY_NODE = f"""{MONTHLY_BALANCES}, balances AS (
    SELECT month_end, customer_id, sum(signed_amount) AS balance
    FROM {month_ends(2020)} JOIN booked ON txn_date <= month_end GROUP BY month_end, customer_id
), placed AS (
    SELECT month_end, region_id, node_id, balance FROM balances b
    LEFT JOIN (SELECT * FROM customer_nodes WHERE COLUMNS(*) IS NOT NULL) n
           ON n.customer_id = b.customer_id AND month_end BETWEEN start_date AND end_date
    QUALIFY row_number() OVER (PARTITION BY month_end, b.customer_id ORDER BY start_date DESC, region_id, node_id) = 1
)
SELECT month_end, region_id, node_id, count(*) AS customers, CAST(sum(balance) AS BIGINT) AS total_balance,
       CAST(sum(greatest(balance, 0)) AS BIGINT) AS storage_units
FROM placed GROUP BY month_end, region_id, node_id"""

STORAGE_BY_POLICY = f"""{MONTHLY_BALANCES}, daily AS (
    SELECT customer_id, today, greatest(sum(signed_amount), 0) AS units
    FROM (SELECT DATE '2020-01-01' + CAST(n AS INTEGER) AS today FROM range(366) AS t(n))
    JOIN booked ON txn_date <= today GROUP BY customer_id, today
), per_customer AS (
    SELECT {truncate_to_month("today")} AS month_start, arg_max(units, today) AS closing, sum(units) AS unit_days,
           max(units) AS peak
    FROM daily GROUP BY 1, customer_id
)
SELECT month_start, count(*) AS customers, CAST(sum(closing) AS BIGINT) AS closing_units,
       {rounded_ratio("sum(unit_days)", "day(last_day(month_start))", 0)} AS mean_units,
       CAST(sum(peak) AS BIGINT) AS peak_units
FROM per_customer GROUP BY month_start"""

NODE_STAYS = f"""{_ALLOCATIONS_CTES}, starts AS (
    SELECT * FROM allocations WHERE COLUMNS(['customer_id', 'region_id', 'node_id', 'start_date']) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id, start_date ORDER BY region_id, node_id) = 1
), moves AS (
    SELECT * FROM starts
    QUALIFY lag([region_id, node_id]) OVER (PARTITION BY customer_id ORDER BY start_date)
            IS DISTINCT FROM [region_id, node_id]
), stays AS (
    SELECT *, lead(start_date) OVER (PARTITION BY customer_id ORDER BY start_date) - start_date AS stayed FROM moves
)
SELECT region_id, region_name, count(*) AS stays, {mean("stayed")} AS mean_days,
       CAST(max(stayed) AS INTEGER) AS longest_days
FROM stays WHERE stayed IS NOT NULL AND region_name IS NOT NULL GROUP BY region_id, region_name"""
