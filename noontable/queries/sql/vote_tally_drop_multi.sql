-- The tally of people with one choice, next to those with several.
-- uses: vote_tally, reaction_choices, poll_winner
SELECT branch_id, created_at, t.menu_index, t.votes, dropped_votes, dropped_users,
       row_number() OVER (PARTITION BY branch_id, created_at
                          ORDER BY t.votes DESC, is_default DESC, t.menu_index) = 1 AS is_winner,
       t.menu_index = w.menu_index AS wins_by_lowest
FROM (
    SELECT branch_id, created_at, menu_index, is_default, count(*) FILTER (choice_count = 1) AS votes,
           count(*) FILTER (choice_count > 1) AS dropped_votes,
           coalesce(string_agg(user_id, ',' ORDER BY user_id) FILTER (choice_count > 1), '') AS dropped_users
    FROM vote_tally LEFT JOIN reaction_choices USING (branch_id, created_at, menu_index)
    GROUP BY ALL
) AS t JOIN poll_winner AS w USING (branch_id, created_at)
