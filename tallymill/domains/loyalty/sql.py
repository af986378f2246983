"""DuckDB reference queries used by the tests to validate the loyalty jobs."""

_BASE_CTES = """
WITH members AS (
    SELECT customer_id, min(join_date) AS join_date FROM registrations
    WHERE customer_id IS NOT NULL AND join_date IS NOT NULL GROUP BY customer_id
), sales AS (
    SELECT o.customer_id, CAST(o.order_time AS DATE) AS order_date, o.pizza_id, p.title AS product_name, p.price,
           coalesce(p.price, 0) AS cost, lower(p.title) = 'ember classic' AS is_bonus_item, m.join_date
    FROM customer_orders o
    JOIN lookups p ON p.id = o.pizza_id AND p.kind = 'Pizza'
    LEFT JOIN members m ON m.customer_id = o.customer_id
    WHERE o.customer_id IS NOT NULL AND o.order_time IS NOT NULL
)"""

CUSTOMER_REPORT = f"""{_BASE_CTES}
SELECT customer_id, count(*) AS purchases, CAST(sum(cost) AS DECIMAL(18,2)) AS spend,
       count(DISTINCT order_date) AS visit_days,
       CAST(sum(cost * if(is_bonus_item, 20, 10)) AS DECIMAL(18,2)) AS points, join_date,
       if(join_date IS NULL, NULL, count(*) FILTER (order_date < join_date)) AS purchases_before,
       CAST(if(join_date IS NULL, NULL, sum(if(order_date < join_date, cost, 0))) AS DECIMAL(18,2)) AS spend_before
FROM sales GROUP BY customer_id, join_date"""

FIRST_ITEMS = f"""{_BASE_CTES}
SELECT DISTINCT customer_id, pizza_id, product_name, order_date FROM sales
QUALIFY order_date = min(order_date) OVER (PARTITION BY customer_id)"""

FAVOURITE_ITEMS = f"""{_BASE_CTES}
SELECT customer_id, pizza_id, product_name, count(*) AS purchases FROM sales
GROUP BY customer_id, pizza_id, product_name
QUALIFY count(*) = max(count(*)) OVER (PARTITION BY customer_id)"""

ITEMS_AROUND_JOIN = f"""{_BASE_CTES}
SELECT customer_id, 'first_after' AS side, join_date, order_date, pizza_id, product_name FROM sales
WHERE order_date >= join_date QUALIFY order_date = min(order_date) OVER (PARTITION BY customer_id)
UNION ALL
SELECT customer_id, 'last_before', join_date, order_date, pizza_id, product_name FROM sales
WHERE order_date < join_date QUALIFY order_date = max(order_date) OVER (PARTITION BY customer_id)"""

PROMO_POINTS = f"""{_BASE_CTES}
SELECT customer_id,
       CAST(sum(cost * if(is_bonus_item OR order_date - join_date BETWEEN 0 AND 6, 20, 10)) AS DECIMAL(18,2)) AS points
FROM sales WHERE join_date IS NOT NULL AND order_date <= DATE '2021-01-31' GROUP BY customer_id"""

MEMBER_RANKING = f"""{_BASE_CTES}, flagged AS (SELECT *, if(order_date >= join_date, 'Y', 'N') AS member_flag FROM sales)
SELECT customer_id, order_date, product_name, price, member_flag,
       CAST(if(member_flag = 'Y', dense_rank() OVER days, NULL) AS INTEGER) AS ranking
FROM flagged WINDOW days AS (PARTITION BY customer_id, member_flag ORDER BY order_date)"""

WEEKLY_SIGNUPS = f"""{_BASE_CTES}, weeks AS (
    SELECT 'sunday' AS variant, join_date, CAST(strftime(join_date, '%U') AS INTEGER) AS week_number FROM members
    UNION ALL
    SELECT 'anchored', join_date, CAST((dayofyear(join_date) - 1) // 7 + 1 AS INTEGER) FROM members
)
SELECT variant, CAST(year(join_date) AS INTEGER) AS calendar_year, week_number, count(*) AS signups
FROM weeks GROUP BY ALL"""
