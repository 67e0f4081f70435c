-- The stored slugs that are not tracked menus.
SELECT menu_slug, count(*) AS row_count, count(DISTINCT branch_id) AS branch_count,
       min(menu_date) AS first_date, max(menu_date) AS last_date
FROM menu_history
WHERE menu_slug NOT IN (SELECT menu_slug FROM menu_types)
GROUP BY ALL
