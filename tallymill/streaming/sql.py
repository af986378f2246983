"""DuckDB reference queries that the tests use to verify the final output of the streaming jobs."""

from tallymill.domains.ledger.sql import MONTHLY_BALANCES
from tallymill.domains.web import sql as web
from tallymill.functions.sql import is_missing

ACCOUNT_BALANCES = f"{MONTHLY_BALANCES} SELECT * FROM monthly"

PRODUCT_FUNNEL = web.PRODUCT_FUNNEL

VISIT_SUMMARY = f"""
SELECT visit_id, min(event_time) AS visit_start_time, max(event_time) AS visit_end_time, {web.EVENT_COUNTS}
FROM (SELECT DISTINCT * FROM web_events) WHERE visit_id IS NOT NULL GROUP BY visit_id"""

CURRENT_PLANS = """
SELECT *, min(start_date) OVER (PARTITION BY customer_id) AS first_date, plan_id = 4 AS has_churned
FROM subscriptions WHERE COLUMNS(*) IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY start_date DESC, plan_id DESC) = 1"""

ORDER_STATUS = f"""
WITH ordered AS (SELECT order_id, count(*) AS n, min(order_time) AS order_time FROM customer_orders GROUP BY order_id),
handed AS (
    SELECT order_id, count(*) AS n, bool_or({is_missing("cancellation")}) AS delivered,
           min(runner_id) FILTER ({is_missing("cancellation")}) AS runner_id
    FROM runner_orders GROUP BY order_id
)
SELECT order_id, coalesce(ordered.n, 0) AS pizzas, coalesce(handed.n, 0) AS runs, order_time,
       CASE WHEN ordered.n IS NULL THEN 'unknown_order' WHEN handed.n IS NULL THEN 'unassigned'
            WHEN delivered THEN 'delivered' ELSE 'cancelled' END AS order_status,
       runner_id
FROM ordered FULL JOIN handed USING (order_id) WHERE order_id IS NOT NULL"""
