-- Each menu-day's offer against that of the menu's day before.
-- uses: offered_dishes
SELECT d.branch_id, d.menu_date, d.menu_slug, group_name, dish, previous_date,
       CASE WHEN min(o.menu_date) = d.menu_date THEN 'added'
            WHEN max(o.menu_date) = previous_date THEN 'removed' ELSE 'repriced' END AS change_kind,
       min(surcharge) FILTER (o.menu_date = previous_date) AS old_extra_price,
       min(surcharge) FILTER (o.menu_date = d.menu_date) AS new_extra_price
FROM (
    SELECT *, unnest([menu_date, previous_date]) AS compared_date
    FROM (
        SELECT *, lag(menu_date) OVER (PARTITION BY branch_id, menu_slug ORDER BY menu_date) AS previous_date
        FROM (SELECT DISTINCT branch_id, menu_date, menu_slug FROM offered_dishes)
    )
    WHERE previous_date IS NOT NULL
) AS d
JOIN offered_dishes AS o ON o.branch_id = d.branch_id AND o.menu_slug = d.menu_slug AND o.menu_date = compared_date
GROUP BY d.branch_id, d.menu_date, d.menu_slug, group_name, dish, previous_date
HAVING old_extra_price IS DISTINCT FROM new_extra_price
