-- Each collected poll's stored tally against its responses.
-- uses: distinct_polls, stored_responses, collected_entries
SELECT branch_id, created_at, len(response_list) AS response_count,
       if(tally_list IS NULL, NULL, coalesce(list_sum(list_transform(stored, lambda t: t[2])), 0))::BIGINT
           AS tally_total,
       coalesce(total_votes, 0) AS valid_votes,
       CASE WHEN tally_list IS NULL OR counted IS NULL THEN 'unreadable'
            WHEN has_double THEN 'double_vote'
            WHEN response_count > valid_votes THEN 'invalid_response'
            WHEN list_transform(stored, lambda t: t[1]) IS DISTINCT FROM list_transform(counted, lambda t: t[1])
                THEN 'tally_incomplete'
            WHEN stored != counted THEN 'tally_differs' ELSE 'ok' END AS status
FROM (
    SELECT *, list_sort(list_transform(
        tally_list, lambda t: [(t ->> 'index')::BIGINT, coalesce((t ->> 'votes')::BIGINT, 0)])) AS stored
    FROM distinct_polls
    WHERE updated_at IS NOT NULL
)
LEFT JOIN (
    SELECT branch_id, created_at, total_votes, list([menu_index, votes] ORDER BY menu_index) AS counted
    FROM collected_entries
    GROUP BY ALL
) USING (branch_id, created_at)
LEFT JOIN (
    SELECT branch_id, created_at, count(user_id) > count(DISTINCT user_id) AS has_double
    FROM stored_responses
    GROUP BY ALL
) USING (branch_id, created_at)
