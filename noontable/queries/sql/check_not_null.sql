-- The number of nulls in each required column.
SELECT *, null_rows = 0 AS passed
FROM (
    SELECT 'menu_history' AS table_name, 'menu_date' AS column_name, count(*) AS total_rows,
           count(*) - count(menu_date) AS null_rows FROM menu_history
    UNION ALL SELECT 'menu_history', 'menu_id', count(*), count(*) - count(menu_id) FROM menu_history
    UNION ALL SELECT 'menu_history', 'menu_slug', count(*), count(*) - count(menu_slug) FROM menu_history
    UNION ALL SELECT 'calorie_lookup', 'menu_date', count(*), count(*) - count(menu_date) FROM calorie_lookup
    UNION ALL SELECT 'calorie_lookup', 'dish', count(*), count(*) - count(dish) FROM calorie_lookup
    UNION ALL SELECT 'calorie_lookup', 'approx_calories', count(*), count(*) - count(approx_calories)
    FROM calorie_lookup
)
