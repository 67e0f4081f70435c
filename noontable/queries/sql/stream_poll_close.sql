-- The votes that stand on the feed before 08:30 UTC on each open poll's day.
-- uses: human_actions, number_emoji, open_entries
SELECT branch_id, created_at, menu_index, menu_slug, count(user_id) AS votes,
       row_number() OVER (PARTITION BY branch_id, created_at
                          ORDER BY count(user_id) DESC, is_default DESC, menu_index) = 1 AS is_winner
FROM open_entries
LEFT JOIN (
    SELECT branch_id, created_at, user_id, min(menu_index) AS menu_index
    FROM (
        SELECT branch_id, created_at, user_id, menu_index
        FROM human_actions
        JOIN number_emoji USING (emoji_name)
        JOIN open_entries USING (branch_id, message_ts, menu_index)
        WHERE epoch_us(ts) < epoch_us(menu_date + TIME '08:30')
        GROUP BY ALL
        HAVING last(action ORDER BY ts, event_id) = 'add'
    )
    GROUP BY ALL
) USING (branch_id, created_at, menu_index)
WHERE message_ts IS NOT NULL
GROUP BY branch_id, created_at, menu_index, menu_slug, is_default
