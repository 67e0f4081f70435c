-- The gaps between a dish's offers at each branch.
-- uses: offered_dishes
SELECT dish, count(*) AS offer_count, count(DISTINCT branch_id) AS branch_count, avg(gap) AS mean_gap_days,
       median(gap) AS median_gap_days, max(gap) AS max_gap_days
FROM (
    SELECT *, lead(menu_date) OVER (PARTITION BY dish, branch_id ORDER BY menu_date) - menu_date AS gap
    FROM (SELECT DISTINCT dish, branch_id, menu_date FROM offered_dishes)
)
GROUP BY dish
