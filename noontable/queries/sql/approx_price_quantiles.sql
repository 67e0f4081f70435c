-- Price quantiles over all priced lunches of a menu and week.
-- uses: lunches
SELECT menu_slug, date_trunc('week', menu_date)::DATE AS week_start, count(*) AS combination_count,
       quantile_disc(total_price, 0.1) AS p10, quantile_disc(total_price, 0.5) AS p50,
       quantile_disc(total_price, 0.9) AS p90, quantile_disc(total_price, 0.99) AS p99
FROM lunches
WHERE total_price IS NOT NULL
GROUP BY ALL
