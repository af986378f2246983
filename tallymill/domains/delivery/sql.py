"""DuckDB reference queries that the tests use to verify the delivery jobs' results."""

from tallymill.functions.sql import mean, is_missing, percent, rounded_ratio


def _names(column: str) -> str:
    """Return a SQL predicate that checks whether a comma-separated list contains the code of topping ``t``."""
    return f"coalesce(list_contains(string_split(replace({column}, ' ', ''), ','), t.code), false)"


def _tokens(column: str) -> str:
    return f"[trim(token, ' ') FOR token IN string_split({column}, ',') IF trim(token, ' ') <> '']"


def _wait_minutes_sql(order_time: str) -> str:
    return f"((epoch_us(pickup_time) - epoch_us({order_time})) // 60000000)"


def _parse_runs_sql(raw_runs: str) -> str:
    return rf"""
    SELECT order_id, runner_id, rating, r.pickup_time AS pickup_text, r.distance AS distance_text,
           r.duration AS duration_text, {is_missing("r.cancellation")} AS delivered,
           if({is_missing("r.cancellation")}, NULL, r.cancellation) AS cancellation,
           if(regexp_full_match(r.pickup_time, '\d\d\d\d-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
              AND r.pickup_time NOT LIKE '0000%', TRY_CAST(r.pickup_time AS TIMESTAMP), NULL) AS pickup_time,
           TRY_CAST(regexp_extract(lower(r.distance), '^ *(\d{{1,6}}(\.\d\d?)?) *(km)? *$', 1) AS DECIMAL(9,2))
               AS distance,
           TRY_CAST(regexp_extract(lower(r.duration), '^ *(\d{{1,6}}) *(mins|minutes?)? *$', 1) AS INTEGER) AS duration
    FROM {raw_runs} r"""


_SPEED_KMH = rounded_ratio("distance", "duration", factor=60)

_BASE_CTES = f"""
WITH pizzas AS (SELECT id AS pizza_id, title AS pizza_name, toppings AS recipe FROM lookups WHERE kind = 'Pizza'),
toppings AS (SELECT id AS topping_id, title AS topping_name, code FROM lookups WHERE kind = 'Topping'),
runs AS ({_parse_runs_sql("runner_orders")}),
clean_lines AS (
    SELECT order_id, customer_id, pizza_id, if({is_missing("exclusions")}, '', exclusions) AS exclusions,
           if({is_missing("extras")}, '', extras) AS extras, order_time
    FROM customer_orders
), lines AS (
    SELECT *, coalesce(order_id IN (SELECT order_id FROM runs WHERE delivered), false) AS is_delivered,
           CAST(row_number() OVER (
               PARTITION BY order_id
               ORDER BY customer_id NULLS FIRST, pizza_id NULLS FIRST, exclusions, extras, order_time NULLS FIRST
           ) AS INTEGER) AS line_no
    FROM clean_lines
), order_totals AS (
    SELECT order_id, count(*) AS line_count, count(pizza_id) AS size, min(customer_id) AS customer_id,
           min(order_time) AS first_time
    FROM lines WHERE order_id IS NOT NULL GROUP BY order_id
)"""

CLEAN_ORDERS = f"""{_BASE_CTES}
SELECT order_id, line_no, customer_id, pizza_id, exclusions, extras, order_time FROM lines"""

CLEAN_RUNS = f"""{_BASE_CTES}
SELECT order_id, runner_id, pickup_time, distance, duration, cancellation,
       (pickup_time IS NULL AND NOT {is_missing("pickup_text")})
       OR (distance IS NULL AND NOT {is_missing("distance_text")})
       OR (duration IS NULL AND NOT {is_missing("duration_text")}) AS unreadable
FROM runs"""

MODIFIER_ROWS = f"""{_BASE_CTES},
split AS (SELECT *, {_tokens("exclusions")} AS left_out, {_tokens("extras")} AS added FROM lines),
placed AS (SELECT *, unnest(generate_series(1, greatest(len(left_out), len(added), 1))) AS n FROM split)
SELECT order_id, customer_id, pizza_id, CAST(n AS INTEGER) AS list_position, coalesce(left_out[n], '') AS exclusion,
       coalesce(added[n], '') AS extra, order_time
FROM placed"""

PROFIT_REPORT = f"""{_BASE_CTES},
charges AS (
    SELECT is_delivered, if(lower(topping_name) = 'cheese', 2, 1) AS charge
    FROM lines JOIN toppings t ON {_names("extras")}
), sums AS (
    SELECT (SELECT coalesce(sum(if(lower(pizza_name) = 'ember classic', 12, 10)), 0)
            FROM lines JOIN pizzas USING (pizza_id) WHERE is_delivered) AS sold,
           (SELECT coalesce(sum(charge), 0) FROM charges WHERE is_delivered) AS charged,
           (SELECT coalesce(sum(charge), 0) FROM charges) AS asked,
           (SELECT round(coalesce(sum(distance), 0) * 0.30, 2) FROM runs WHERE delivered) AS pay
)
SELECT CAST(sold AS DECIMAL(18,2)) AS revenue, CAST(charged AS DECIMAL(18,2)) AS extras_delivered,
       CAST(asked AS DECIMAL(18,2)) AS extras_all, CAST(sold + charged AS DECIMAL(18,2)) AS revenue_with_extras,
       CAST(pay AS DECIMAL(18,2)) AS runner_cost,
       CAST(CAST(sold AS DECIMAL(18,2)) - pay AS DECIMAL(18,2)) AS net_revenue
FROM sums"""

ORDER_REPORT = f"""{_BASE_CTES}, distinct_runs AS ({_parse_runs_sql("(SELECT DISTINCT * FROM runner_orders)")})
SELECT customer_id, order_id, runner_id, rating, first_time AS order_time, pickup_time,
       {_wait_minutes_sql("first_time")} AS wait_minutes, duration, {_SPEED_KMH} AS speed_kmh, line_count AS pizzas
FROM distinct_runs JOIN order_totals USING (order_id) WHERE delivered AND rating BETWEEN 1 AND 5"""

EXTEND_MENU = f"""{_BASE_CTES}, menu AS (
    SELECT *, false AS is_new FROM pizzas
    UNION ALL
    SELECT (SELECT coalesce(max(id), 0) + 1 FROM lookups), 'Supreme', NULL, true
    WHERE NOT EXISTS (SELECT 1 FROM pizzas WHERE lower(pizza_name) = 'supreme')
)
SELECT pizza_id, pizza_name, CAST(count(topping_id) AS INTEGER) AS topping_count,
       string_agg(topping_name, ', ' ORDER BY lower(topping_name), topping_id) AS ingredients
FROM menu LEFT JOIN toppings t ON is_new OR {_names("recipe")} GROUP BY pizza_id, pizza_name"""

ORDER_OVERVIEW = f"""{_BASE_CTES}, largest AS (
    SELECT order_id, count(*) AS size FROM lines WHERE is_delivered AND pizza_id IS NOT NULL
    GROUP BY order_id ORDER BY size DESC, order_id LIMIT 1
)
SELECT count(order_id) AS pizzas, count(DISTINCT order_id) AS order_count,
       (SELECT order_id FROM largest) AS largest_order_id, (SELECT size FROM largest) AS largest_order_pizzas,
       (SELECT max(duration) - min(duration) FROM runs) AS duration_range
FROM lines"""

ITEMS_BY_TYPE = f"""{_BASE_CTES}
SELECT pizza_id, pizza_name, count(*) AS ordered, count(*) FILTER (is_delivered) AS delivered,
       CAST(row_number() OVER (ORDER BY count(*) DESC, pizza_id) AS INTEGER) AS popularity
FROM lines JOIN pizzas USING (pizza_id) GROUP BY pizza_id, pizza_name"""

CUSTOMER_MIX = f"""{_BASE_CTES}
SELECT customer_id, count(*) FILTER (lower(pizza_name) = 'ember classic') AS ember_classic,
       count(*) FILTER (lower(pizza_name) = 'garden drift') AS garden_drift,
       count(*) FILTER (lower(pizza_name) NOT IN ('ember classic', 'garden drift')) AS other_pizzas,
       count(*) FILTER (is_delivered AND (exclusions <> '' OR extras <> '')) AS changed,
       count(*) FILTER (is_delivered AND exclusions = '' AND extras = '') AS unchanged,
       count(*) FILTER (is_delivered AND exclusions <> '' AND extras <> '') AS both_changes
FROM lines LEFT JOIN pizzas USING (pizza_id) WHERE customer_id IS NOT NULL GROUP BY customer_id"""

CUSTOMER_DISTANCE = f"""{_BASE_CTES},
by_line AS (SELECT customer_id, {mean("distance")} AS km_by_line FROM lines JOIN runs USING (order_id) GROUP BY 1),
by_run AS (
    SELECT customer_id, {mean("distance")} AS km_by_run
    FROM (SELECT DISTINCT customer_id, order_id FROM lines) JOIN runs USING (order_id) GROUP BY 1
)
SELECT * FROM by_line JOIN by_run USING (customer_id)"""

VOLUME_BY_TIME = """
WITH timed AS (SELECT order_time FROM customer_orders WHERE order_id IS NOT NULL AND order_time IS NOT NULL)
SELECT CAST(hour(order_time) AS INTEGER) AS hour_of_day, NULL AS day_name, count(*) AS pizzas FROM timed GROUP BY 1
UNION ALL
SELECT NULL, dayname(order_time), count(*) FROM timed GROUP BY 2"""

RUNNER_SCORECARD = f"""{_BASE_CTES},
assigned AS (SELECT * FROM runs WHERE runner_id IS NOT NULL AND order_id IS NOT NULL),
by_line AS (
    SELECT runner_id, {mean(_wait_minutes_sql("order_time"))} AS wait_by_line FROM assigned JOIN lines USING (order_id) GROUP BY 1
), by_run AS (
    SELECT runner_id, count(*) AS runs, count(*) FILTER (delivered) AS deliveries,
           {mean(_wait_minutes_sql("first_time"))} AS wait_by_run
    FROM assigned LEFT JOIN order_totals USING (order_id) GROUP BY 1
)
SELECT runner_id, by_run.runs, deliveries, {percent("deliveries", "by_run.runs")} AS success_percent,
       wait_by_line, wait_by_run
FROM by_run LEFT JOIN by_line USING (runner_id)"""

RUN_SPEED = f"""{_BASE_CTES}
SELECT runner_id, order_id, distance, duration, {_SPEED_KMH} AS speed_kmh
FROM runs WHERE delivered AND distance IS NOT NULL"""

PREP_BY_SIZE = f"""{_BASE_CTES}
SELECT size AS pizzas, count({_wait_minutes_sql("first_time")}) AS timed_runs, {mean(_wait_minutes_sql("first_time"))} AS mean_minutes
FROM runs JOIN order_totals USING (order_id) GROUP BY size"""

PREP_TIME_MODEL = f"""{_BASE_CTES}, observed AS (
    SELECT size, (epoch_us(pickup_time) - epoch_us(first_time)) / 60000000 AS wait
    FROM runs JOIN order_totals USING (order_id) WHERE wait IS NOT NULL
)
SELECT count(*) AS observations,
       if(count(DISTINCT size) > 1, regr_intercept(wait, size), NULL) AS base_minutes,
       if(count(DISTINCT size) > 1, regr_slope(wait, size), NULL) AS minutes_per_pizza,
       if(count(DISTINCT size) > 1 AND count(DISTINCT wait) > 1, regr_r2(wait, size), NULL) AS r_squared
FROM observed"""

TOP_MODIFIERS = f"""{_BASE_CTES}, named AS (
    SELECT 'extra' AS modifier, t.* FROM lines JOIN toppings t ON {_names("extras")}
    UNION ALL
    SELECT 'exclusion', t.* FROM lines JOIN toppings t ON {_names("exclusions")}
)
SELECT modifier, topping_id, topping_name, count(*) AS pizzas,
       CAST(row_number() OVER (PARTITION BY modifier ORDER BY count(*) DESC, topping_id) AS INTEGER) AS place
FROM named GROUP BY modifier, topping_id, topping_name"""


def _item_label_sql(exclusions: str, extras: str) -> str:
    topping_names_sql = "SELECT string_agg(topping_name, ', ' ORDER BY topping_id) FROM toppings t WHERE"
    return (
        f"concat(pizza_name, ' - Exclude ' || ({topping_names_sql} {_names(exclusions)}),"
        f" ' - Extra ' || ({topping_names_sql} {_names(extras)}))"
    )


ITEM_LABELS = f"""{_BASE_CTES}, merged AS (
    SELECT order_id, pizza_id, string_agg(DISTINCT exclusions, ',') AS all_exclusions,
           string_agg(DISTINCT extras, ',') AS all_extras
    FROM lines GROUP BY order_id, pizza_id
)
SELECT order_id, pizza_id, {_item_label_sql("exclusions", "extras")} AS line_label,
       {_item_label_sql("all_exclusions", "all_extras")} AS merged_label
FROM lines JOIN merged USING (order_id, pizza_id) JOIN pizzas USING (pizza_id)"""

_PORTIONS_CTES = f"""{_BASE_CTES}, offered AS (
    SELECT *, unnest(list_distinct(string_split(replace(concat(recipe, ',', extras), ' ', ''), ','))) AS code
    FROM lines JOIN pizzas USING (pizza_id)
), portions AS (
    SELECT order_id, line_no, pizza_id, is_delivered, topping_id, topping_name,
           if({_names("exclusions")}, 0, CAST({_names("recipe")} AS INTEGER) + CAST({_names("extras")} AS INTEGER)) AS n
    FROM offered JOIN toppings t USING (code)
)"""

INGREDIENT_LABELS = f"""{_PORTIONS_CTES}, listed AS (
    SELECT order_id, line_no, string_agg(part, ', ' ORDER BY topping_id) AS by_id,
           string_agg(part, ', ' ORDER BY lower(topping_name), topping_id) AS by_name
    FROM (SELECT *, if(n = 2, '2x', '') || topping_name AS part FROM portions WHERE n > 0) GROUP BY order_id, line_no
)
SELECT l.order_id, pizza_id, pizza_name || ': ' || by_id AS label_by_id, pizza_name || ': ' || by_name AS label_by_name
FROM lines l JOIN pizzas USING (pizza_id)
LEFT JOIN listed s ON s.order_id IS NOT DISTINCT FROM l.order_id AND s.line_no = l.line_no"""

INGREDIENT_USAGE = f"""{_PORTIONS_CTES}
SELECT topping_id, topping_name, CAST(sum(n) AS BIGINT) AS portions
FROM portions WHERE is_delivered AND n > 0 GROUP BY topping_id, topping_name"""

LINE_INGREDIENT_SET = f"""{_PORTIONS_CTES}
SELECT order_id, line_no, pizza_id, topping_id, topping_name, n AS portions FROM portions"""
