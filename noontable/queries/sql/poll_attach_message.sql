-- The polls, with a missing message id taken from the latest receipt.
-- uses: distinct_polls
SELECT branch_id, created_at, menu_date, coalesce(message_ts, receipt) AS message_ts, menus, responses, tally,
       summary, updated_at
FROM distinct_polls
LEFT JOIN (
    SELECT branch_id, created_at, first(message_ts ORDER BY posted_at DESC, message_ts DESC) AS receipt
    FROM poll_messages
    GROUP BY ALL
) USING (branch_id, created_at)
