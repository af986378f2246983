"""DuckDB reference queries used by the tests to validate the interest jobs."""

from tallymill.functions.sql import mean, truncate_to_month, percent, rounded_ratio

_BASE_CTES = f"""
WITH panel AS (
    SELECT * REPLACE (
        if(regexp_full_match(_year, '[1-9][0-9][0-9][0-9]') AND regexp_full_match(_month, '0?[1-9]|1[0-2]'),
           TRY_CAST(_year || '-' || _month || '-01' AS DATE), NULL) AS month_year
    ) FROM interest_metrics
), metrics AS (SELECT * FROM panel WHERE interest_id IS NOT NULL),
listed AS (SELECT * FROM metrics JOIN interest_map ON id = interest_id),
dense AS (SELECT interest_id FROM metrics GROUP BY interest_id HAVING count(DISTINCT month_year) >= 6),
averages AS (
    SELECT month_year AS month_start, interest_id, interest_name,
           {rounded_ratio("composition", "index_value")} AS average_composition
    FROM listed WHERE month_year IS NOT NULL AND composition IS NOT NULL AND index_value <> 0
)"""

CLEAN_METRICS = f"{_BASE_CTES} SELECT * FROM metrics"

ORPHAN_KEYS = f"""{_BASE_CTES}, orphans AS (
    SELECT DISTINCT interest_id, 'not_in_map' AS side FROM metrics ANTI JOIN interest_map ON id = interest_id
    UNION ALL
    SELECT id, 'not_in_metrics' FROM interest_map ANTI JOIN metrics ON id = interest_id
)
SELECT *, count(*) OVER (PARTITION BY side) AS side_total FROM orphans"""

COVERAGE = f"""{_BASE_CTES}, counted AS (
    SELECT interest_id, interest_name, count(*) AS records, count(DISTINCT month_year) AS month_count,
           (SELECT count(DISTINCT month_year) FROM metrics) AS panel_months
    FROM listed GROUP BY interest_id, interest_name
)
SELECT *, month_count = panel_months AS in_every_month FROM counted"""

DETAIL = f"""{_BASE_CTES}
SELECT interest_id, month_year AS month_start, composition, index_value, ranking, percentile_ranking, interest_name,
       interest_summary, created_at, last_modified,
       coalesce(CAST(month_year AS TIMESTAMP) < created_at, false) AS before_creation,
       coalesce(month_year < {truncate_to_month("created_at")}, false) AS before_creation_month
FROM listed WHERE month_year IS NOT NULL"""

COVERAGE_CURVE = f"""{_BASE_CTES}, sizes AS (SELECT count(month_year) AS dated_rows FROM metrics GROUP BY interest_id),
levels AS (
    SELECT dated_rows, count(*) AS interests, sum(count(*)) OVER (ORDER BY dated_rows DESC) AS reached,
           sum(count(*)) OVER () AS total
    FROM sizes GROUP BY dated_rows
)
SELECT dated_rows, interests, {percent("reached", "total")} AS cumulative_percent
FROM levels WHERE cumulative_percent > 90"""

REMOVAL_IMPACT = f"""{_BASE_CTES}, counted AS (
    SELECT month_year AS month_start, count(*) AS records, count(*) - count(p.interest_id) AS without_id,
           count(d.interest_id) AS kept, count(p.interest_id) - count(d.interest_id) AS dropped,
           count(DISTINCT d.interest_id) AS dense_interests
    FROM panel p LEFT JOIN dense d ON d.interest_id = p.interest_id GROUP BY month_year
)
SELECT *, {percent("dropped", "kept + dropped")} AS dropped_percent FROM counted"""

COMPOSITION_EXTREMES = f"""{_BASE_CTES}, peaks AS (
    SELECT interest_id, max(composition) AS peak_composition FROM metrics JOIN dense USING (interest_id)
    WHERE composition IS NOT NULL GROUP BY interest_id
), placed AS (
    SELECT 'top' AS side, row_number() OVER (ORDER BY peak_composition DESC, interest_id) AS n, * FROM peaks
    UNION ALL
    SELECT 'bottom', row_number() OVER (ORDER BY peak_composition, interest_id), * FROM peaks
)
SELECT DISTINCT side, CAST(n AS INTEGER) AS place, interest_id, month_year AS month_start, peak_composition
FROM placed JOIN metrics USING (interest_id) WHERE n <= 10 AND composition = peak_composition"""

BEST_AVERAGE_RANK = f"""{_BASE_CTES}, means AS (
    SELECT interest_id, interest_name, {mean("ranking")} AS mean_ranking FROM listed JOIN dense USING (interest_id)
    WHERE ranking IS NOT NULL GROUP BY interest_id, interest_name
)
SELECT CAST(row_number() OVER (ORDER BY mean_ranking, interest_id) AS INTEGER) AS place, *
FROM means QUALIFY place <= 5"""

MOST_VOLATILE = f"""{_BASE_CTES}, chosen AS (
    SELECT interest_id, interest_name,
           CAST(round(CAST(stddev_samp(percentile_ranking) AS DECIMAL(28,9)), 2) AS DECIMAL(18,2)) AS deviation,
           min(percentile_ranking) AS low_value, max(percentile_ranking) AS high_value
    FROM listed JOIN dense USING (interest_id) GROUP BY interest_id, interest_name
    HAVING count(percentile_ranking) > 1 ORDER BY deviation DESC, interest_id LIMIT 5
), standings AS (SELECT DISTINCT interest_id, month_year, percentile_ranking FROM metrics)
SELECT c.interest_id, interest_name, deviation, low.month_year AS low_month, low_value,
       high.month_year AS high_month, high_value
FROM chosen c JOIN standings low ON low.interest_id = c.interest_id AND low.percentile_ranking = low_value
JOIN standings high ON high.interest_id = c.interest_id AND high.percentile_ranking = high_value"""

MONTHLY_TOP_TEN = f"""{_BASE_CTES}, winners AS (
    SELECT *, CAST(rank() OVER (PARTITION BY month_start ORDER BY average_composition DESC) AS INTEGER) AS place
    FROM averages QUALIFY place <= 10
)
SELECT month_start, place, interest_id, interest_name, average_composition,
       {rounded_ratio("sum(average_composition) OVER monthly", "count(*) OVER monthly")} AS month_mean,
       count(*) OVER (PARTITION BY interest_id) AS appearances
FROM winners WINDOW monthly AS (PARTITION BY month_start)"""

ROLLING_LEADER = f"""{_BASE_CTES}, leaders AS (
    SELECT * FROM averages
    QUALIFY row_number() OVER (PARTITION BY month_start ORDER BY average_composition DESC, interest_id) = 1
), rolled AS (
    SELECT *, {rounded_ratio("sum(average_composition) OVER recent", "count(*) OVER recent")} AS moving_average,
           lag(interest_name || ' : ' || average_composition, 1) OVER (ORDER BY month_start) AS one_back,
           lag(interest_name || ' : ' || average_composition, 2) OVER (ORDER BY month_start) AS two_back
    FROM leaders WINDOW recent AS (ORDER BY month_start ROWS 2 PRECEDING)
)
SELECT * FROM rolled WHERE month_start BETWEEN DATE '2018-09-01' AND DATE '2019-08-01'"""

PANEL_BUILD = f"""
WITH listed AS (
    SELECT customer_id, if(count(join_date) > 0, 'member', 'non_member') AS customer_list
    FROM registrations WHERE customer_id IS NOT NULL GROUP BY customer_id
), lists AS (
    SELECT customer_list, count(*) AS size, greatest(sum(size) OVER () - size, 1) AS other_size, count(*) OVER () AS n
    FROM listed GROUP BY customer_list
), shown AS (
    SELECT customer_list, {truncate_to_month("event_time")} AS month_start, product_id AS interest_id,
           count(DISTINCT customer_id) AS customers
    FROM (SELECT DISTINCT customer_id, cookie_id FROM registrations) JOIN listed USING (customer_id)
    JOIN web_events USING (cookie_id) JOIN lookups ON id = page_id AND kind = 'Page'
    WHERE event_time IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL
), shares AS (
    SELECT *, sum(customers * other_size) OVER (PARTITION BY month_start, interest_id) AS all_shares
    FROM shown JOIN lists USING (customer_list)
), ranked AS (
    SELECT *, {rounded_ratio("n * customers * other_size", "all_shares")}::DECIMAL(9,2) AS index_value,
           rank() OVER (rivals ORDER BY index_value DESC)::INTEGER AS ranking, count(*) OVER rivals AS n_rivals
    FROM shares WINDOW rivals AS (PARTITION BY customer_list, month_start)
)
SELECT customer_list, month_start, interest_id, customers, {percent("customers", "size")}::DECIMAL(9,2) AS composition,
       index_value, ranking, {percent("n_rivals - ranking", "n_rivals")}::DECIMAL(9,2) AS percentile_ranking
FROM ranked"""
