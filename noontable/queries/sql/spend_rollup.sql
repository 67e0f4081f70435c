-- Orders per month at three grains.
-- uses: order_history
SELECT month_start, ['branch', 'city', 'all'][grouping(city) + grouping(branch_id) + 1] AS grain, city, branch_id,
       count(*) AS order_count, sum(total_votes)::BIGINT AS portions,
       coalesce(sum(total_votes * total_price), 0) AS spend, count(*) - count(total_price) AS unpriced_orders,
       sum(total_votes * approx_calories) / nullif(sum(total_votes) FILTER (approx_calories IS NOT NULL), 0)
           AS mean_calories,
       count(*) FILTER (total_votes = 0) AS no_vote_orders
FROM (
    SELECT *, date_trunc('month', menu_date)::DATE AS month_start
    FROM order_history LEFT JOIN branches USING (branch_id)
)
GROUP BY month_start, ROLLUP (city, branch_id)
