-- Each person's choice if they made only one.
-- uses: reaction_choices
SELECT DISTINCT branch_id, created_at, user_id, if(choice_count = 1, menu_index, NULL) AS choice_index, choice_count
FROM reaction_choices
