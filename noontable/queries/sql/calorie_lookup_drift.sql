-- The stored lookup against a rebuild.
-- uses: calories_rebuild
SELECT dish, group_name, o.approx_calories AS old_calories, n.approx_calories AS new_calories,
       n.approx_calories - o.approx_calories AS difference,
       CASE WHEN o.dish IS NULL THEN 'added' WHEN n.dish IS NULL THEN 'dropped'
            WHEN o.approx_calories = n.approx_calories THEN 'same' ELSE 'changed' END AS change_kind
FROM (FROM calorie_lookup WHERE dish IS NOT NULL) AS o FULL JOIN calories_rebuild AS n USING (dish, group_name)
