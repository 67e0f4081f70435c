-- The entries of collected polls with readable responses, with their votes and whether they won.
-- uses: distinct_polls, ballot_from_json, stored_votes
SELECT *, (sum(votes) OVER poll)::BIGINT AS total_votes, count(*) OVER poll AS entry_count,
       count(*) OVER (PARTITION BY branch_id, created_at, votes) AS tied_entries,
       row_number() OVER (poll ORDER BY votes DESC, is_default DESC, menu_index) = 1 AS won
FROM (
    SELECT b.*, count(user_id) AS votes
    FROM ballot_from_json AS b
    SEMI JOIN (FROM distinct_polls WHERE updated_at IS NOT NULL AND response_list IS NOT NULL)
        USING (branch_id, created_at)
    LEFT JOIN stored_votes USING (branch_id, created_at, menu_index)
    GROUP BY ALL
)
WINDOW poll AS (PARTITION BY branch_id, created_at)
