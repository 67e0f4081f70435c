-- Each order day with the votes of its last seven days.
-- uses: order_history, stored_votes
SELECT branch_id, menu_date, voters, team_size, team_voters, team_voters / nullif(team_size, 0) AS turnout, voters_7d,
       avg(voters) OVER (PARTITION BY branch_id ORDER BY menu_date RANGE INTERVAL 6 DAYS PRECEDING) AS mean_voters_7d
FROM (
    SELECT d.branch_id, d.menu_date, count(DISTINCT user_id) FILTER (v.menu_date = d.menu_date) AS voters,
           (SELECT count(*) FROM chat_users AS t WHERE t.branch_id = d.branch_id) AS team_size,
           count(DISTINCT user_id) FILTER (v.menu_date = d.menu_date AND u.branch_id = d.branch_id) AS team_voters,
           count(DISTINCT user_id) AS voters_7d
    FROM (SELECT DISTINCT branch_id, menu_date FROM order_history) AS d
    LEFT JOIN stored_votes AS v ON v.branch_id = d.branch_id AND v.menu_date BETWEEN d.menu_date - 6 AND d.menu_date
    LEFT JOIN chat_users AS u USING (user_id)
    GROUP BY d.branch_id, d.menu_date
)
