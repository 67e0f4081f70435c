-- Each person's lowest stored choice that is on the ballot.
-- uses: stored_responses, ballot_from_json
SELECT branch_id, created_at, user_id, menu_date, menu_index, menu_slug, main_name, side_name, total_price,
       approx_calories
FROM stored_responses JOIN ballot_from_json USING (branch_id, created_at, menu_index)
WHERE user_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY branch_id, created_at, user_id ORDER BY menu_index) = 1
