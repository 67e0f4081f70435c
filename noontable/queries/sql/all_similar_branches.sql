-- Every pair of branches that shares at least half of its dishes. The query may miss a few of them.
-- uses: offered_dishes
WITH repertoires AS (SELECT branch_id, list(DISTINCT dish) AS dishes FROM offered_dishes GROUP BY ALL)
SELECT a.branch_id AS branch_a, b.branch_id AS branch_b, len(list_intersect(a.dishes, b.dishes)) AS shared_dishes,
       shared_dishes / (len(a.dishes) + len(b.dishes) - shared_dishes) AS similarity
FROM repertoires AS a JOIN repertoires AS b ON a.branch_id < b.branch_id
WHERE similarity >= 0.5
