"""DuckDB reference queries that the tests use to verify the retail jobs' results."""

from tallymill.functions.sql import mean, percent, quantile, rounded_ratio

_BASE_CTES = """
WITH RECURSIVE products AS (
    SELECT s.code AS product_id, s.price, s.title || ' ' || g.title || ' - ' || c.title AS product_name,
           c.id AS category_id, g.id AS segment_id, s.id AS style_id,
           c.title AS category_name, g.title AS segment_name, s.title AS style_name
    FROM lookups s JOIN lookups g ON g.id = s.parent_id JOIN lookups c ON c.id = g.parent_id
    WHERE s.kind = 'Style' AND g.kind = 'Segment' AND c.kind = 'Category'
), lines AS (
    SELECT *, qty * CAST(price AS DECIMAL(20,2)) AS amount, amount * discount * 0.01 AS reduction FROM retail_sales
), sold AS (
    SELECT * EXCLUDE (p.price) FROM lines JOIN products p ON product_id = prod_id
), receipt_count AS (SELECT count(DISTINCT txn_id) AS total FROM retail_sales)"""

PRODUCT_DETAILS = f"{_BASE_CTES} SELECT * FROM products"


def _tier_sales_sql(name: str, level: str, parent_expr: str, discount_expr: str) -> str:
    return f"""
    SELECT '{name}' AS tier, {level}_id AS node_id, {level}_name AS node_name, sum(qty) AS units,
           sum(amount) AS revenue, {discount_expr} AS discount_value,
           sum(sum(amount)) OVER (PARTITION BY min({parent_expr})) AS parent_revenue
    FROM sold GROUP BY 2, 3"""


SALES_REPORT = f"""{_BASE_CTES}, tiers AS (
    {_tier_sales_sql("product", "style", "segment_id", "round(sum(reduction), 2)")}
    UNION ALL {_tier_sales_sql("segment", "segment", "category_id", "sum(round(reduction, 2))")}
    UNION ALL {_tier_sales_sql("category", "category", "0", "sum(round(reduction, 2))")}
    UNION ALL SELECT 'total', NULL, NULL, sum(qty), sum(amount), round(sum(reduction), 2), NULL FROM lines
)
SELECT tier, node_id, node_name, CAST(units AS BIGINT) AS units, CAST(revenue AS DECIMAL(18,2)) AS revenue,
       CAST(discount_value AS DECIMAL(18,2)) AS discount_value, {percent("revenue", "parent_revenue")} AS share_percent
FROM tiers"""

BEST_SELLERS = f"""{_BASE_CTES}, totals AS (
    SELECT segment_id, category_id, prod_id, product_name, CAST(coalesce(sum(qty), 0) AS BIGINT) AS units,
           CAST(coalesce(sum(amount), 0) AS DECIMAL(18,2)) AS revenue
    FROM sold GROUP BY ALL
)
SELECT 'segment' AS tier, segment_id AS node_id, 1 AS place, prod_id, product_name, units, revenue
FROM totals QUALIFY units = max(units) OVER (PARTITION BY segment_id)
UNION ALL
SELECT 'category', category_id, 1, prod_id, product_name, units, revenue
FROM totals QUALIFY units = max(units) OVER (PARTITION BY category_id)
UNION ALL
SELECT 'overall', NULL, CAST(row_number() OVER (ORDER BY revenue DESC, prod_id) AS INTEGER) AS place,
       prod_id, product_name, units, revenue
FROM totals QUALIFY place <= 3"""

HIERARCHY_ROLLUP = f"""{_BASE_CTES}, chains(prod_id, node_id, parent_id, seen) AS (
    SELECT code, id, parent_id, [id] FROM lookups WHERE kind = 'Style'
    UNION ALL
    SELECT prod_id, l.id, l.parent_id, list_append(seen, l.id)
    FROM chains c JOIN lookups l ON l.id = c.parent_id WHERE NOT list_contains(seen, l.id)
)
SELECT node_id, kind, title, count(DISTINCT seen[1]) AS styles, CAST(max(len(seen)) - 1 AS INTEGER) AS height,
       CAST(coalesce(sum(qty), 0) AS BIGINT) AS units, CAST(coalesce(sum(amount), 0) AS DECIMAL(18,2)) AS revenue
FROM lines JOIN chains USING (prod_id) JOIN lookups ON id = node_id GROUP BY node_id, kind, title"""

TRANSACTION_STATS = f"""{_BASE_CTES}, grouped AS (
    SELECT 'all' AS shopper_group, * FROM lines
    UNION ALL SELECT if(is_member, 'member', 'non_member'), * FROM lines WHERE is_member IS NOT NULL
), receipts AS (
    SELECT shopper_group, count(DISTINCT prod_id) AS kinds, coalesce(sum(amount), 0) AS revenue,
           round(coalesce(sum(reduction), 0)) AS discount
    FROM grouped WHERE txn_id IS NOT NULL GROUP BY shopper_group, txn_id
)
SELECT shopper_group, count(*) AS receipts, {percent("count(*)", "(FROM receipt_count)")} AS share_percent,
       {mean("kinds", 0)} AS mean_products, {mean("revenue")} AS mean_revenue, {mean("discount")} AS mean_discount
FROM receipts GROUP BY shopper_group"""

REVENUE_QUARTILES = f"""{_BASE_CTES}, receipts AS (
    SELECT CAST(coalesce(sum(amount), 0) AS DECIMAL(18,2)) AS revenue
    FROM lines WHERE txn_id IS NOT NULL GROUP BY txn_id
)
SELECT count(*) AS receipts, {quantile("revenue", 0.25)} AS p25, {quantile("revenue", 0.5)} AS p50,
       {quantile("revenue", 0.75)} AS p75
FROM (SELECT revenue, percent_rank() OVER (ORDER BY revenue) AS percent_rank FROM receipts)"""

PENETRATION = f"""{_BASE_CTES}
SELECT prod_id, product_name, count(DISTINCT txn_id) AS receipts,
       {percent("count(DISTINCT txn_id)", "(FROM receipt_count)")} AS penetration_percent
FROM sold WHERE qty >= 1 AND txn_id IS NOT NULL GROUP BY prod_id, product_name"""

TOP_TRIPLES = f"""{_BASE_CTES}, held AS (SELECT DISTINCT txn_id, prod_id, product_name FROM sold WHERE qty >= 1),
triples AS (
    SELECT 'exact' AS variant, string_agg(prod_id, ',' ORDER BY prod_id) AS prod_ids,
           string_agg(product_name, ' , ' ORDER BY prod_id) AS product_names
    FROM sold WHERE txn_id IS NOT NULL GROUP BY txn_id HAVING count(*) = 3
    UNION ALL
    SELECT 'subsets', concat_ws(',', a.prod_id, b.prod_id, c.prod_id),
           concat_ws(' , ', a.product_name, b.product_name, c.product_name)
    FROM held a JOIN held b ON b.txn_id = a.txn_id AND b.prod_id > a.prod_id
    JOIN held c ON c.txn_id = a.txn_id AND c.prod_id > b.prod_id
)
SELECT *, count(*) AS receipts FROM triples GROUP BY variant, prod_ids, product_names
QUALIFY count(*) = max(count(*)) OVER (PARTITION BY variant)"""

_ITEMSETS = f"""{_BASE_CTES},
held AS (SELECT DISTINCT txn_id, prod_id FROM lines WHERE qty >= 1 AND txn_id IS NOT NULL AND prod_id IS NOT NULL),
grown(txn_id, items) AS (
    SELECT txn_id, [prod_id] FROM held
    UNION ALL
    SELECT txn_id, list_append(items, prod_id) FROM grown JOIN held USING (txn_id) WHERE prod_id > items[-1]
    QUALIFY count(*) OVER (PARTITION BY items, prod_id) * 100 >= greatest(200, (FROM receipt_count))
), itemsets AS (SELECT items, count(*) AS receipts FROM grown GROUP BY items)"""

FREQUENT_ITEMSETS = f"""{_ITEMSETS}
SELECT array_to_string(items, ',') AS prod_ids, CAST(len(items) AS INTEGER) AS set_size, receipts,
       {percent("receipts", "(FROM receipt_count)")} AS support_percent
FROM itemsets WHERE len(items) > 1"""

ASSOCIATION_RULES = f"""{_ITEMSETS}
SELECT array_to_string(given.items, ',') AS given_prod_ids, single.items[1] AS prod_id, whole.receipts,
       {percent("whole.receipts", "given.receipts")} AS confidence_percent,
       {rounded_ratio("whole.receipts * (FROM receipt_count)", "given.receipts * single.receipts")} AS lift
FROM itemsets whole
JOIN itemsets single ON len(single.items) = 1 AND list_has_all(whole.items, single.items)
JOIN itemsets given ON given.items = [item FOR item IN whole.items IF item <> single.items[1]]"""
