-- Runs of a person's events with at most five minutes between them.
-- uses: human_actions
SELECT branch_id, user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS event_count,
       count(*) FILTER (action = 'remove') AS remove_count
FROM (
    SELECT *, count(*) FILTER (pause > 300000000) OVER (PARTITION BY branch_id, user_id ORDER BY ts) AS session
    FROM (
        SELECT *, epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY branch_id, user_id ORDER BY ts) AS pause
        FROM human_actions
        WHERE user_id IS NOT NULL
    )
)
GROUP BY branch_id, user_id, session
