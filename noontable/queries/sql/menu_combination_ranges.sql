-- Price and calorie ranges over each menu-day's lunches.
-- uses: lunches
SELECT branch_id, menu_date, menu_slug, count(*) AS combination_count, min(total_price) AS min_price,
       avg(total_price) AS mean_price, max(total_price) AS max_price, min(approx_calories) AS min_calories,
       avg(approx_calories) AS mean_calories, max(approx_calories) AS max_calories
FROM lunches
GROUP BY ALL
