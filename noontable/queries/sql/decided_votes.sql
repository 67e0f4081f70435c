-- Stored votes, and whether each was for the entry that was ordered.
-- uses: stored_votes, collected_entries
SELECT v.*, won
FROM stored_votes AS v JOIN collected_entries USING (branch_id, created_at, menu_index)
