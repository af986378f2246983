"""DuckDB reference queries that the tests use to verify the clickstream jobs' results."""

from tallymill.functions.sql import mean, truncate_to_month, percent, rounded_ratio

EVENT_COUNTS = """count(*) FILTER (event_type = 1) AS page_views, count(*) FILTER (event_type = 2) AS cart_adds,
       count(*) FILTER (event_type = 3) AS purchases, count(*) FILTER (event_type = 4) AS impressions,
       count(*) FILTER (event_type = 5) AS ad_clicks"""

_BASE_CTES = f"""
WITH clicks AS (
    SELECT e.*, p.title, p.product_id, p.product_category
    FROM web_events e LEFT JOIN lookups p ON p.id = e.page_id AND p.kind = 'Page'
), visit_counts AS (
    SELECT visit_id, min(event_time) AS visit_start_time, {EVENT_COUNTS},
           count(*) FILTER (lower(title) = 'checkout') AS checkouts,
           string_agg(title, ', ' ORDER BY sequence_number NULLS FIRST, page_id)
               FILTER (event_type = 2 AND product_id IS NOT NULL) AS cart_products
    FROM clicks WHERE visit_id IS NOT NULL GROUP BY visit_id
), visits AS (
    SELECT v.*, c.id AS campaign_id, c.title AS campaign_name
    FROM visit_counts v
    LEFT JOIN (SELECT * FROM lookups WHERE kind = 'Campaign') c ON visit_start_time BETWEEN start_date AND end_date
    QUALIFY row_number() OVER (PARTITION BY visit_id ORDER BY start_date DESC, c.title, c.id) = 1
), funnel AS (
    SELECT page_id, title AS product_name, product_category, count(*) FILTER (event_type = 1) AS views,
           count(*) FILTER (event_type = 2) AS cart_adds,
           count(*) FILTER (event_type = 2 AND purchases = 0) AS abandoned,
           count(*) FILTER (event_type = 2 AND purchases > 0) AS purchased
    FROM clicks JOIN visit_counts USING (visit_id)
    WHERE product_id IS NOT NULL AND event_type IN (1, 2) GROUP BY page_id, title, product_category
)"""

PRODUCT_FUNNEL = f"{_BASE_CTES} SELECT * EXCLUDE (product_category) FROM funnel"

CATEGORY_FUNNEL = f"""{_BASE_CTES}
SELECT product_category, CAST(sum(views) AS BIGINT) AS views, CAST(sum(cart_adds) AS BIGINT) AS cart_adds,
       CAST(sum(abandoned) AS BIGINT) AS abandoned, CAST(sum(purchased) AS BIGINT) AS purchased
FROM funnel GROUP BY product_category"""

FUNNEL_LEADERS = f"""{_BASE_CTES}, metrics AS (
    SELECT page_id, product_name,
           unnest(['views', 'cart_adds', 'purchased', 'abandoned', 'fewest_views', 'conversion']) AS metric,
           CAST(unnest([views, cart_adds, purchased, abandoned, views, {percent("purchased", "views")}])
                AS DECIMAL(18,2)) AS metric_value
    FROM funnel
)
SELECT metric, CAST(row_number() OVER best AS INTEGER) AS place, page_id, product_name, metric_value
FROM metrics WHERE metric_value IS NOT NULL
WINDOW best AS (PARTITION BY metric ORDER BY if(metric = 'fewest_views', metric_value, -metric_value), page_id)
QUALIFY place <= 3"""

CONVERSION_RATES = f"""{_BASE_CTES}, rates AS (
    SELECT CAST(100 * avg(cart_adds / nullif(views, 0)) AS DECIMAL(28,10)) AS to_cart,
           CAST(100 * avg(purchased / nullif(cart_adds, 0)) AS DECIMAL(28,10)) AS to_purchase
    FROM funnel
)
SELECT CAST(round(to_cart, 2) AS DECIMAL(18,2)) AS view_to_cart_percent,
       CAST(round(to_purchase, 2) AS DECIMAL(18,2)) AS cart_to_purchase_percent
FROM rates"""

_OWNERS_CTE = """owners AS (
    SELECT visit_id, min(customer_id) AS customer_id
    FROM (SELECT DISTINCT visit_id, cookie_id FROM web_events) JOIN registrations USING (cookie_id) GROUP BY visit_id
)"""

VISIT_SUMMARY = f"""{_BASE_CTES}, {_OWNERS_CTE}
SELECT visit_id, customer_id, visit_start_time, page_views, cart_adds, purchases, purchases > 0 AS has_purchase,
       campaign_name, impressions, ad_clicks, cart_products
FROM visits LEFT JOIN owners USING (visit_id)"""


def _uplift_sql(unit: str) -> str:
    return f"""exposures AS (
    SELECT campaign_id, campaign_name,
           CASE WHEN ad_clicks > 0 THEN 'clicked' WHEN impressions > 0 THEN 'shown' ELSE 'none' END AS exposure,
           count(*) AS {unit}, count(*) FILTER (purchases > 0) AS buying_{unit},
           {percent("count(*) FILTER (purchases > 0)", "count(*)")} AS purchase_percent,
           {mean("page_views")} AS mean_views, {mean("cart_adds")} AS mean_cart_adds
    FROM {unit} WHERE campaign_id IS NOT NULL GROUP BY 1, 2, 3
)
SELECT e.*, {percent(f"e.buying_{unit} * n.{unit} - n.buying_{unit} * e.{unit}", f"e.{unit} * n.{unit}")}
       AS uplift_points
FROM exposures e LEFT JOIN exposures n ON n.campaign_id = e.campaign_id AND n.exposure = 'none'"""


CAMPAIGN_UPLIFT = f"{_BASE_CTES}, {_uplift_sql('visits')}"

CUSTOMER_UPLIFT = f"""{_BASE_CTES}, {_OWNERS_CTE}, customers AS (
    SELECT campaign_id, campaign_name, {EVENT_COUNTS}
    FROM web_events JOIN owners USING (visit_id) JOIN visits USING (visit_id)
    WHERE customer_id IS NOT NULL GROUP BY campaign_id, campaign_name, customer_id
), {_uplift_sql("customers")}"""

SITE_OVERVIEW = f"""{_BASE_CTES}, steps AS (
    SELECT count(*) FILTER (lower(title) = 'checkout') AS begun, count(*) FILTER (lower(title) = 'confirmation') AS done
    FROM clicks
)
SELECT (SELECT count(DISTINCT customer_id) FROM registrations) AS user_count,
       (SELECT {rounded_ratio("count(cookie_id)", "count(DISTINCT customer_id)", 0)}
        FROM registrations WHERE customer_id IS NOT NULL) AS cookies_per_user,
       count(*) AS visits,
       CAST({percent("count(*) FILTER (purchases > 0)", "count(*)", 4)} AS DECIMAL(9,4)) AS purchase_percent,
       (SELECT {percent("begun - done", "begun")} FROM steps) AS abandon_by_event,
       {percent("count(*) FILTER (checkouts > 0 AND purchases = 0)", "count(*) FILTER (checkouts > 0)")}
           AS abandon_by_visit
FROM visit_counts"""

MONTHLY_TRAFFIC = f"""
SELECT {truncate_to_month("event_time")} AS month_start, count(DISTINCT visit_id) AS visits, {EVENT_COUNTS},
       count(*) FILTER (event_type IS NULL OR event_type NOT BETWEEN 1 AND 5) AS other_events
FROM web_events WHERE event_time IS NOT NULL GROUP BY 1"""

TOP_PAGES = f"""{_BASE_CTES}, known AS (SELECT * FROM clicks WHERE title IS NOT NULL AND event_time IS NOT NULL),
counted AS (
    SELECT 'all_events' AS variant, page_id, title, count(*) AS hits FROM known GROUP BY ALL
    UNION ALL
    SELECT 'views', page_id, title, count(*) FROM known WHERE event_type = 1 GROUP BY ALL
)
SELECT variant, CAST(row_number() OVER (PARTITION BY variant ORDER BY hits DESC, page_id) AS INTEGER) AS place,
       page_id, title AS page_name, hits
FROM counted QUALIFY place <= 3"""

FUNNEL_FALLOUT = f"""{_BASE_CTES}, viewed AS (
    SELECT visit_id, min(sequence_number) AS step FROM clicks
    WHERE event_type = 1 AND product_id IS NOT NULL AND visit_id IS NOT NULL AND sequence_number IS NOT NULL GROUP BY 1
), added AS (
    SELECT visit_id, min(sequence_number) AS step FROM clicks JOIN viewed USING (visit_id)
    WHERE event_type = 2 AND product_id IS NOT NULL AND sequence_number > viewed.step GROUP BY 1
), checked_out AS (
    SELECT visit_id, min(sequence_number) AS step FROM clicks JOIN added USING (visit_id)
    WHERE event_type = 1 AND lower(title) = 'checkout' AND sequence_number > added.step GROUP BY 1
), bought AS (
    SELECT DISTINCT visit_id FROM clicks JOIN checked_out USING (visit_id)
    WHERE event_type = 3 AND sequence_number > step
), stages (stage_no, stage_name, visits) AS (
    SELECT 1, 'visit', count(*) FROM visit_counts
    UNION ALL SELECT 2, 'product_view', count(*) FROM viewed
    UNION ALL SELECT 3, 'cart_add', count(*) FROM added
    UNION ALL SELECT 4, 'checkout', count(*) FROM checked_out
    UNION ALL SELECT 5, 'purchase', count(*) FROM bought
), losses AS (
    SELECT *, visits - lead(visits) OVER (ORDER BY stage_no) AS fallen_out, max(visits) OVER () AS total FROM stages
)
SELECT * EXCLUDE (total), {percent("fallen_out", "visits")} AS fallout_percent,
       {percent("visits", "total")} AS reach_percent
FROM losses"""

CAMPAIGN_ATTRIBUTION = """
WITH timed AS (
    FROM web_events WHERE visit_id IS NOT NULL AND event_time IS NOT NULL
), campaigns AS (
    FROM lookups WHERE kind = 'Campaign'
), visits AS (
    SELECT visit_id, coalesce('customer ' || min(customer_id), 'visit ' || visit_id) AS buyer,
           min(event_time) FILTER (event_type = 3) AS sold
    FROM timed LEFT JOIN (SELECT cookie_id, min(customer_id) AS customer_id FROM registrations GROUP BY 1)
        USING (cookie_id)
    GROUP BY visit_id
), clicks AS (
    SELECT buyer, event_time, id
    FROM timed JOIN visits USING (visit_id) JOIN campaigns ON event_time BETWEEN start_date AND end_date
    WHERE event_type = 5
    QUALIFY row_number() OVER (PARTITION BY visit_id, event_time ORDER BY start_date DESC, title, id) = 1
), credits AS (
    SELECT id, 1 / count(*) OVER (PARTITION BY visit_id) AS share,
           row_number() OVER (PARTITION BY visit_id ORDER BY event_time) = 1 AS is_first,
           row_number() OVER (PARTITION BY visit_id ORDER BY event_time DESC) = 1 AS is_last
    FROM visits LEFT JOIN clicks ON clicks.buyer = visits.buyer AND event_time <= sold WHERE sold IS NOT NULL
), parts AS (
    SELECT id, title FROM campaigns
    UNION ALL BY NAME SELECT id, 1 AS click FROM clicks
    UNION ALL BY NAME FROM credits
    UNION ALL BY NAME SELECT NULL AS id
)
SELECT id AS campaign_id, max(title) AS campaign_name, count(click) AS clicks,
       count(*) FILTER (is_first) AS first_click_sales, count(*) FILTER (is_last) AS last_click_sales,
       coalesce(sum(share), 0) AS shared_sales
FROM parts GROUP BY id"""

IDENTITY_RESOLUTION = """
WITH RECURSIVE uses AS (
    SELECT DISTINCT cookie_id, customer_id, NULL::VARCHAR AS visit_id, 'customer ' || customer_id AS hub
    FROM registrations
    UNION ALL SELECT DISTINCT cookie_id, NULL::BIGINT, visit_id, 'visit ' || visit_id FROM web_events
), links AS (
    SELECT DISTINCT a.cookie_id, b.cookie_id AS other FROM uses a JOIN uses b USING (hub) WHERE a.cookie_id <> other
), labels (cookie_id, identity_id) USING KEY (cookie_id) AS (
    SELECT DISTINCT cookie_id, cookie_id FROM uses WHERE cookie_id IS NOT NULL
    UNION ALL
    SELECT other, min(changed.identity_id)
    FROM labels changed JOIN links USING (cookie_id) JOIN recurring.labels known ON known.cookie_id = other
    GROUP BY other HAVING min(changed.identity_id) < min(known.identity_id)
), identities AS (
    SELECT identity_id, min(customer_id) AS customer_id, count(DISTINCT customer_id) AS customers,
           count(DISTINCT cookie_id) AS cookies, count(DISTINCT visit_id) AS visits
    FROM uses JOIN labels USING (cookie_id) GROUP BY identity_id
)
SELECT * FROM labels JOIN identities USING (identity_id)"""
