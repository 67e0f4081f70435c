-- The true number of different voters per city and week, and in total.
-- uses: stored_votes
SELECT ['city_week', 'city', 'week', 'all'][grouping(city, week_start) + 1] AS grain, city, week_start,
       count(*) AS vote_count, count(DISTINCT user_id) AS voters
FROM (
    SELECT *, date_trunc('week', menu_date)::DATE AS week_start
    FROM stored_votes LEFT JOIN branches USING (branch_id)
)
GROUP BY CUBE (city, week_start)
HAVING count(*) > 0
