-- Each open poll's outcome on the feed before 07:30 and before 08:30 UTC.
-- uses: human_actions, number_emoji, open_entries
WITH entries AS (
    SELECT *, unnest([TIME '07:30', TIME '08:30']) AS deadline FROM open_entries WHERE message_ts IS NOT NULL
), standing AS (
    SELECT branch_id, created_at, deadline, user_id, menu_index
    FROM human_actions JOIN number_emoji USING (emoji_name) JOIN entries USING (branch_id, message_ts, menu_index)
    WHERE epoch_us(ts) < epoch_us(menu_date + deadline)
    GROUP BY ALL
    HAVING last(action ORDER BY ts, event_id) = 'add'
), outcomes AS (
    SELECT branch_id, created_at, deadline, sum(votes)::BIGINT AS total_votes,
           first(menu_index ORDER BY votes DESC, is_default DESC, menu_index) AS winner
    FROM (
        SELECT branch_id, created_at, deadline, menu_index, is_default, count(user_id) AS votes
        FROM entries
        LEFT JOIN (SELECT * EXCLUDE (menu_index), min(menu_index) AS menu_index FROM standing GROUP BY ALL)
            USING (branch_id, created_at, deadline, menu_index)
        GROUP BY ALL
    )
    GROUP BY ALL
)
SELECT branch_id, created_at, arg_min(total_votes, deadline) AS early_votes, arg_min(winner, deadline) AS early_winner,
       arg_max(total_votes, deadline) AS final_votes, arg_max(winner, deadline) AS final_winner,
       early_winner != final_winner AS changes_order
FROM outcomes
GROUP BY branch_id, created_at
