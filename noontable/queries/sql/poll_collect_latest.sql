-- The outcome of collecting each branch's newest open poll.
-- uses: distinct_polls, latest_poll, poll_summary, poll_winner, result_text
SELECT branch_id, created_at, o.menu_date, s.summary IS NOT NULL AS collected,
       coalesce(s.summary, p.summary) AS summary,
       if(collected, TIMESTAMPTZ '2025-04-28 08:30:00+00', NULL) AS updated_at, w.total_votes,
       w.menu_index AS winner_index, message, open_polls - collected::BIGINT AS open_polls_left
FROM (
    SELECT branch_id, open_created_at AS created_at, open_menu_date AS menu_date, open_polls
    FROM latest_poll
    WHERE open_polls > 0
) AS o
JOIN distinct_polls AS p USING (branch_id, created_at)
LEFT JOIN poll_summary AS s USING (branch_id, created_at)
LEFT JOIN poll_winner AS w USING (branch_id, created_at)
LEFT JOIN result_text USING (branch_id, created_at)
