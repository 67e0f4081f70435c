-- One row per voter.
-- uses: decided_votes
SELECT user_id, count(*) AS vote_count, count(DISTINCT branch_id) AS branch_count,
       first(menu_slug ORDER BY slug_votes DESC, menu_slug) AS favourite_slug, avg(total_price) AS mean_price,
       avg(approx_calories) AS mean_calories, count(*) FILTER (won) AS win_count,
       max(streak) AS longest_losing_streak
FROM (
    SELECT *, count(*) FILTER (NOT won) OVER (PARTITION BY user_id, wins) AS streak,
           count(menu_slug) OVER (PARTITION BY user_id, menu_slug) AS slug_votes
    FROM (
        SELECT *, count(*) FILTER (won) OVER (PARTITION BY user_id ORDER BY created_at, branch_id) AS wins
        FROM decided_votes
    )
)
GROUP BY user_id
