-- Median price and availability by city, menu and week.
-- uses: menu_days
SELECT *, if(lag(week_start) OVER menu = week_start - 7,
             median_price / nullif(lag(median_price) OVER menu, 0), NULL) AS price_ratio
FROM (
    SELECT city, menu_slug, date_trunc('week', menu_date)::DATE AS week_start, count(*) AS menu_days,
           count(*) FILTER (is_available) / count(*) AS available_share, median(base_price) AS median_price
    FROM menu_days LEFT JOIN branches USING (branch_id)
    GROUP BY ALL
)
WINDOW menu AS (PARTITION BY city, menu_slug ORDER BY week_start)
