-- Votes and wins against an even split.
-- uses: collected_entries
SELECT menu_slug, menu_index, is_default, count(*) AS entry_count, sum(e.votes)::BIGINT AS votes,
       sum(total_votes / e.entry_count) AS expected_votes, sum(e.votes) / expected_votes AS lift,
       count(*) FILTER (won) AS win_count
FROM collected_entries AS e
WHERE total_votes > 0
GROUP BY menu_slug, menu_index, is_default
