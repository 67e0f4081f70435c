-- Pairs of a person's neighbouring votes.
-- uses: decided_votes
SELECT from_slug, after_win, to_slug, count(*) AS transition_count,
       count(*) / sum(count(*)) OVER (PARTITION BY from_slug, after_win) AS probability
FROM (
    SELECT menu_slug AS from_slug, won AS after_win,
           lead(menu_slug) OVER (PARTITION BY user_id ORDER BY created_at, branch_id) AS to_slug
    FROM decided_votes
    WHERE menu_slug IS NOT NULL
)
WHERE to_slug IS NOT NULL
GROUP BY from_slug, after_win, to_slug
