-- Offered dishes whose name is not in the lookup.
-- uses: offered_dishes
SELECT dish, group_name, min(menu_date) AS first_date, max(menu_date) AS last_date,
       count(DISTINCT branch_id) AS branch_count
FROM offered_dishes ANTI JOIN calorie_lookup USING (dish)
GROUP BY ALL
