-- Each person's one vote per open poll.
-- uses: reaction_choices
SELECT branch_id, created_at, user_id, min(menu_index) AS menu_index
FROM reaction_choices
GROUP BY ALL
