-- Main-dish options per branch, day and menu name.
SELECT branch_id, menu_date, menu_name, count(option_id) AS option_count
FROM menu_history
WHERE group_name = 'Ana Yemek Seçimi'
GROUP BY ALL
