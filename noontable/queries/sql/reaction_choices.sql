-- People's number reactions that match an entry of an open poll.
-- uses: reactions_extract, number_emoji, open_entries
SELECT branch_id, created_at, user_id, menu_index, menu_slug,
       count(*) OVER (PARTITION BY branch_id, created_at, user_id) AS choice_count
FROM reactions_extract
JOIN number_emoji USING (emoji_name)
JOIN open_entries USING (branch_id, message_ts, menu_index)
WHERE user_id NOT IN (SELECT user_id FROM bots)
