-- Every ordered pair of colleagues who agree in three fifths of at least eight shared polls.
-- uses: stored_votes
SELECT branch_id, a.user_id, b.user_id AS other_id
FROM stored_votes AS a JOIN stored_votes AS b USING (branch_id, created_at)
WHERE a.user_id != b.user_id
GROUP BY ALL
HAVING count(*) >= 8 AND 5 * count(*) FILTER (a.menu_index = b.menu_index) >= 3 * count(*)
