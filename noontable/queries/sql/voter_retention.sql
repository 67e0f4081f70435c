-- Every person in every week from their first, and whether they voted in it.
-- uses: stored_votes
WITH weeks AS (SELECT DISTINCT user_id, date_trunc('week', menu_date)::DATE AS week FROM stored_votes)
SELECT cohort_week, week_number, count(*) AS cohort_size, count(week) AS active_voters,
       count(week) / count(*) AS retention
FROM (
    SELECT user_id, min(week) AS cohort_week,
           unnest(generate_series(0, ((SELECT max(week) FROM weeks) - min(week)) // 7)) AS week_number
    FROM weeks
    GROUP BY user_id
) AS p
LEFT JOIN weeks AS w ON w.user_id = p.user_id AND w.week = cohort_week + (7 * week_number)::INTEGER
GROUP BY ALL
