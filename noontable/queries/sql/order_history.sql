-- The winning entry of each collected poll.
-- uses: collected_entries
SELECT branch_id, created_at, menu_date, menu_index, menu_slug, main_name, main_option_id, side_name,
       side_option_id, total_price, approx_calories, menu_url, votes, total_votes,
       CASE WHEN total_votes = 0 THEN 'no_votes' WHEN tied_entries = 1 THEN 'most_votes'
            WHEN is_default THEN 'tie_default' ELSE 'tie_lowest' END AS decided_by
FROM collected_entries
WHERE won
