-- Votes per entry of every open poll that has a good read.
-- uses: open_entries, latest_good_reads, lowest_choices
SELECT branch_id, created_at, menu_index, menu_slug, is_default, choice AS label, count(user_id) AS votes,
       (sum(count(user_id)) OVER (PARTITION BY branch_id, created_at))::BIGINT AS total_votes
FROM open_entries
SEMI JOIN latest_good_reads USING (branch_id, message_ts)
LEFT JOIN lowest_choices USING (branch_id, created_at, menu_index)
GROUP BY branch_id, created_at, menu_index, menu_slug, is_default, choice
