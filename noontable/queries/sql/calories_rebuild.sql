-- The lookup that the keyword rules give.
-- uses: offered_dishes, dish_components
SELECT max(menu_date) AS menu_date, dish, group_name,
       coalesce(nullif(protein_kcal + carb_kcal, 0), nullif(standalone_kcal, 0), 300) AS approx_calories
FROM offered_dishes JOIN dish_components USING (dish)
GROUP BY ALL
