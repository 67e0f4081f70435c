-- Each entry's voters, and for the default the team members without a vote.
-- uses: vote_tally, ballot_from_json, lowest_choices
SELECT branch_id, created_at, menu_index, t.menu_slug, votes AS chosen_portions,
       if(t.is_default, coalesce(silent_members, 0), 0) AS default_portions,
       round((votes + default_portions) * total_price, 2) AS cost
FROM vote_tally AS t
JOIN ballot_from_json USING (branch_id, created_at, menu_index)
LEFT JOIN (
    SELECT branch_id, created_at, count(*) AS silent_members
    FROM (SELECT DISTINCT branch_id, created_at FROM vote_tally)
    JOIN chat_users USING (branch_id)
    ANTI JOIN bots USING (user_id)
    ANTI JOIN lowest_choices USING (branch_id, created_at, user_id)
    GROUP BY ALL
) USING (branch_id, created_at)
WHERE votes + default_portions > 0
