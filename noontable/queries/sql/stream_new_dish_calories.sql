-- The stored lookup, extended by every offered dish.
-- uses: calories_rebuild
SELECT dish, group_name, greatest(o.menu_date, n.menu_date) AS menu_date,
       coalesce(o.approx_calories, n.approx_calories) AS approx_calories, o.dish IS NULL AS is_new
FROM (FROM calorie_lookup WHERE dish IS NOT NULL) AS o FULL JOIN calories_rebuild AS n USING (dish, group_name)
