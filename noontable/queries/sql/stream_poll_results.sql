-- Each tallied open poll's result, with the time of the read that it comes from.
-- uses: poll_summary, poll_winner, latest_good_reads
SELECT DISTINCT branch_id, created_at, fetched_at, s.total_votes, menu_index AS winner_index, s.summary
FROM poll_summary AS s
JOIN poll_winner USING (branch_id, created_at)
JOIN polls USING (branch_id, created_at)
JOIN latest_good_reads USING (branch_id, message_ts)
