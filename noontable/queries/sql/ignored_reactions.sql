-- Every reaction to an open poll, counted under the first rule that drops it.
-- uses: reactions_extract, number_emoji, open_entries
SELECT branch_id, created_at, count(*) AS reactions, count(*) FILTER (fate = 'bot') AS by_bots,
       count(*) FILTER (fate = 'emoji') AS other_emoji, count(*) FILTER (fate = 'off') AS off_ballot,
       count(*) FILTER (fate = 'choice') - count(DISTINCT user_id) FILTER (fate = 'choice') AS extra_choices,
       count(DISTINCT user_id) FILTER (fate = 'choice') AS total_votes
FROM (
    SELECT *, CASE WHEN user_id IN (SELECT user_id FROM bots) THEN 'bot'
                   WHEN menu_index IS NULL THEN 'emoji'
                   WHEN list_contains(indexes, menu_index) THEN 'choice'
                   ELSE 'off' END AS fate
    FROM reactions_extract
    LEFT JOIN number_emoji USING (emoji_name)
    JOIN (SELECT branch_id, created_at, message_ts, list(menu_index) AS indexes FROM open_entries GROUP BY ALL)
        USING (branch_id, message_ts)
)
GROUP BY ALL
