-- Down days, grouped by the next up day.
-- uses: menu_days
SELECT branch_id, menu_slug, min(menu_date) AS first_date, max(menu_date) AS last_date, count(*) AS down_days, back_on
FROM (
    SELECT *, (SELECT min(u.menu_date) FROM menu_days AS u
               WHERE u.is_available AND u.branch_id = d.branch_id AND u.menu_slug = d.menu_slug
                 AND u.menu_date > d.menu_date) AS back_on
    FROM menu_days AS d
    WHERE NOT is_available
)
GROUP BY ALL
