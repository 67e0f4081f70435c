-- The winning entry of each tallied open poll.
-- uses: vote_tally, ballot_from_json
SELECT branch_id, created_at, menu_date, menu_index, b.menu_slug, main_name, main_option_id, side_name,
       side_option_id, total_price, approx_calories, menu_url, votes, total_votes,
       CASE WHEN total_votes = 0 THEN 'no_votes'
            WHEN count(*) OVER (PARTITION BY branch_id, created_at, votes) = 1 THEN 'most_votes'
            WHEN b.is_default THEN 'tie_default' ELSE 'tie_lowest' END AS decided_by
FROM vote_tally JOIN ballot_from_json AS b USING (branch_id, created_at, menu_index)
QUALIFY row_number() OVER (PARTITION BY branch_id, created_at ORDER BY votes DESC, b.is_default DESC, menu_index) = 1
