-- The newest poll and the newest open poll of each branch.
-- uses: distinct_polls
SELECT branch_id, l.created_at AS latest_created_at, l.menu_date AS latest_menu_date,
       l.message_ts AS latest_message_ts, o.created_at AS open_created_at, o.menu_date AS open_menu_date,
       o.message_ts AS open_message_ts, coalesce(o.open_polls, 0) AS open_polls,
       o.created_at IS NOT NULL AND l.updated_at IS NOT NULL AS open_is_stale
FROM (FROM distinct_polls QUALIFY created_at = max(created_at) OVER (PARTITION BY branch_id)) AS l
LEFT JOIN (
    SELECT *, count(*) OVER (PARTITION BY branch_id) AS open_polls
    FROM distinct_polls
    WHERE updated_at IS NULL
    QUALIFY created_at = max(created_at) OVER (PARTITION BY branch_id)
) AS o USING (branch_id)
