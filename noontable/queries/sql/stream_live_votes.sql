-- The numbers that stand for each person on each message.
-- uses: human_actions, number_emoji
SELECT branch_id, message_ts, user_id, min(menu_index) FILTER (stands) AS current_index,
       count(*) FILTER (stands) AS standing_count, sum(events)::BIGINT AS event_count, max(last_ts) AS last_event_at
FROM (
    SELECT branch_id, message_ts, user_id, menu_index, last(action ORDER BY ts, event_id) = 'add' AS stands,
           count(*) AS events, max(ts) AS last_ts
    FROM human_actions JOIN number_emoji USING (emoji_name)
    WHERE message_ts IS NOT NULL AND user_id IS NOT NULL
    GROUP BY ALL
)
GROUP BY ALL
