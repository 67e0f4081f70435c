-- Each dish once per menu-day and course, with its surcharge, its calories and the menu's base price.
-- uses: offered_dishes
SELECT branch_id, menu_date, menu_slug, is_main, dish, min(surcharge) AS surcharge,
       min(min(menu_base_price)) OVER (PARTITION BY branch_id, menu_date, menu_slug) AS base_price,
       coalesce(max(approx_calories), 300) AS kcal
FROM offered_dishes LEFT JOIN (SELECT dish, approx_calories FROM calorie_lookup) USING (dish)
GROUP BY branch_id, menu_date, menu_slug, is_main, dish
