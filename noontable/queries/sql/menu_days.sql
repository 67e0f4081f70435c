-- Each menu-day's lowest base price, and whether any of its rows says that it is offered.
SELECT branch_id, menu_date, menu_slug, min(menu_base_price) AS base_price, bool_or(is_available) AS is_available
FROM menu_history
GROUP BY ALL
