-- Each ballot day's main against that of the menu's ballot day before.
-- uses: ballot_from_json
SELECT branch_id, menu_slug, count(*) AS ballot_days, count(DISTINCT dish) AS distinct_mains,
       count(*) FILTER (dish = dish_before) AS repeat_days, repeat_days / nullif(count(*) - 1, 0) AS repeat_share
FROM (
    SELECT *, lag(dish) OVER (PARTITION BY branch_id, menu_slug ORDER BY menu_date) AS dish_before
    FROM (
        SELECT branch_id, menu_slug, menu_date, first(main_name ORDER BY created_at DESC, menu_index) AS dish
        FROM ballot_from_json
        WHERE menu_slug IS NOT NULL AND main_name IS NOT NULL
        GROUP BY ALL
    )
)
GROUP BY branch_id, menu_slug
