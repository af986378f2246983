"""DuckDB reference queries that the tests use to verify the weekly jobs."""

from tallymill.functions.sql import mean, percent, rounded_ratio

_BASE_CTES = rf"""
WITH pieces AS (
    SELECT *, regexp_extract(week_date, '^(\d\d?)/(\d\d?)/(\d\d|\d\d\d\d)$', ['d', 'm', 'y']) AS piece FROM weekly_sales
), parsed AS (
    SELECT *, TRY_CAST(
        CASE WHEN length(piece.y) = 4 THEN '' WHEN piece.y < '70' THEN '20' ELSE '19' END
        || nullif(piece.y, '0000') || '-' || piece.m || '-' || piece.d AS DATE) AS real_date
    FROM pieces
), clean AS (
    SELECT real_date AS week_date, CAST(strftime(real_date, '%U') AS INTEGER) AS week_number,
           CAST(month(real_date) AS INTEGER) AS month_number, CAST(year(real_date) AS INTEGER) AS calendar_year,
           p.region, platform,
           CASE WHEN regexp_full_match(upper(p.segment), 'C[1-4]|F[1-3]') THEN upper(p.segment)
                WHEN lower(p.segment) = 'null' THEN 'unknown' END AS segment,
           CASE WHEN p.segment LIKE '%1' THEN 'Young Adults' WHEN p.segment LIKE '%2' THEN 'Middle Aged'
                WHEN p.segment LIKE '%3' OR p.segment LIKE '%4' THEN 'Retirees' ELSE 'unknown' END AS age_band,
           CASE WHEN p.segment ILIKE 'C%' THEN 'Couples' WHEN p.segment ILIKE 'F%' THEN 'Families'
                ELSE 'unknown' END AS demographic,
           customer_type, transactions, sales, {rounded_ratio("sales", "transactions")} AS avg_transaction
    FROM parsed p
), dated AS (SELECT * FROM clean WHERE week_date IS NOT NULL)"""

_SALES_CHANGE_METRICS = f"""CAST(sales_before AS BIGINT) AS sales_before, CAST(sales_after AS BIGINT) AS sales_after,
       CAST(sales_after - sales_before AS BIGINT) AS sales_change,
       {percent("sales_after - sales_before", "sales_before")} AS change_percent"""


def _sales_share_sql(condition: str) -> str:
    return percent(f"sum(sales) FILTER ({condition})", "sum(sales)")


CLEAN = f"{_BASE_CTES} SELECT * FROM clean"

LOAD_DELIVERY = f"""{_BASE_CTES}
SELECT week_date, count(*) AS records, CAST(sum(transactions) AS BIGINT) AS total_transactions,
       CAST(sum(sales) AS BIGINT) AS total_sales
FROM dated GROUP BY week_date"""

IMPACT_REPORT = f"""{_BASE_CTES}, sums AS (
    SELECT calendar_year, width_weeks,
           sum(sales) FILTER (week_number BETWEEN 24 - width_weeks AND 23) AS sales_before,
           sum(sales) FILTER (week_number BETWEEN 24 AND 23 + width_weeks) AS sales_after
    FROM (SELECT *, unnest([4, 12]) AS width_weeks FROM dated) GROUP BY calendar_year, width_weeks
)
SELECT calendar_year, width_weeks, {_SALES_CHANGE_METRICS} FROM sums"""

IMPACT_BY_DIMENSION = f"""{_BASE_CTES}, labelled AS (
    SELECT week_date, sales, unnest(['region', 'platform', 'customer_type', 'age_band', 'demographic']) AS dimension,
           unnest([lower(dated.region), lower(platform), lower(customer_type), nullif(age_band, 'unknown'),
                   nullif(demographic, 'unknown')]) AS dimension_value
    FROM dated
), sums AS (
    SELECT dimension, dimension_value,
           sum(sales) FILTER (week_date BETWEEN DATE '2020-03-22' AND DATE '2020-06-13') AS sales_before,
           sum(sales) FILTER (week_date BETWEEN DATE '2020-06-14' AND DATE '2020-09-05') AS sales_after
    FROM labelled WHERE dimension_value IS NOT NULL GROUP BY dimension, dimension_value
)
SELECT dimension, dimension_value, {_SALES_CHANGE_METRICS} FROM sums WHERE sales_before <> 0 AND sales_after IS NOT NULL"""

WORST_IMPACT = f"""
SELECT * FROM ({IMPACT_BY_DIMENSION})
QUALIFY row_number() OVER (PARTITION BY dimension ORDER BY change_percent, dimension_value) = 1"""

CALENDAR_AUDIT = f"""{_BASE_CTES}, weekdays AS (
    SELECT week_number, dayofweek(week_date) AS weekday, dayname(week_date) AS day_name, count(*) AS n
    FROM dated GROUP BY ALL
)
SELECT CAST(w AS INTEGER) AS week_number, CAST(coalesce(sum(n), 0) AS BIGINT) AS records, count(n) = 0 AS is_missing,
       string_agg(day_name, ', ' ORDER BY weekday) AS day_names
FROM range(1, 54) AS t(w) LEFT JOIN weekdays ON week_number = w GROUP BY w"""

REGION_MONTH_SALES = f"""{_BASE_CTES}
SELECT lower(dated.region) AS region, month_number, CAST(sum(sales) AS BIGINT) AS total_sales
FROM dated GROUP BY 1, 2"""

PLATFORM_SHARE = f"""{_BASE_CTES}
SELECT calendar_year, month_number, CAST(sum(sales) AS BIGINT) AS total_sales,
       {_sales_share_sql("lower(platform) = 'retail'")} AS retail_percent,
       {_sales_share_sql("lower(platform) = 'online'")} AS online_percent
FROM dated GROUP BY calendar_year, month_number"""

DEMOGRAPHIC_SHARE = f"""{_BASE_CTES}
SELECT calendar_year, CAST(sum(sales) AS BIGINT) AS total_sales, {_sales_share_sql("demographic = 'Couples'")} AS couples_percent,
       {_sales_share_sql("demographic = 'Families'")} AS families_percent, {_sales_share_sql("demographic = 'unknown'")} AS unknown_percent
FROM dated GROUP BY calendar_year"""

RETAIL_CONTRIBUTION = f"""{_BASE_CTES}
SELECT age_band, demographic, CAST(sum(sales) AS BIGINT) AS total_sales,
       CAST(rank() OVER (ORDER BY sum(sales) DESC NULLS LAST) AS INTEGER) AS place
FROM clean WHERE lower(platform) = 'retail' GROUP BY age_band, demographic"""

_TRANSACTION_SIZE_METRICS = f"""CAST(sum(transactions) AS BIGINT) AS total_transactions, {mean("avg_transaction")} AS mean_of_averages,
       {rounded_ratio("sum(sales)", "sum(transactions)")} AS true_average"""

TRANSACTION_SIZE = f"""{_BASE_CTES}
SELECT 'year_platform' AS grain, calendar_year, lower(platform) AS platform, {_TRANSACTION_SIZE_METRICS} FROM dated GROUP BY 2, 3
UNION ALL
SELECT 'year', calendar_year, NULL, {_TRANSACTION_SIZE_METRICS} FROM dated GROUP BY 2
UNION ALL
SELECT 'platform', NULL, lower(platform), {_TRANSACTION_SIZE_METRICS} FROM dated GROUP BY 3"""
