-- The number reactions in the hour after each posting.
-- uses: human_actions, number_emoji
SELECT m.branch_id, m.message_ts, posted_at, count(ts) AS first_hour_adds, min(ts) AS first_vote_at,
       (epoch_us(min(ts)) - epoch_us(posted_at)) / 1e6 AS delay_seconds
FROM (SELECT DISTINCT branch_id, message_ts, posted_at FROM poll_messages) AS m
LEFT JOIN (FROM human_actions JOIN number_emoji USING (emoji_name) WHERE action = 'add' AND user_id IS NOT NULL) AS e
    ON e.branch_id = m.branch_id AND e.message_ts = m.message_ts
    AND ts >= posted_at AND epoch_us(ts) < epoch_us(posted_at) + 3600000000
GROUP BY m.branch_id, m.message_ts, posted_at
