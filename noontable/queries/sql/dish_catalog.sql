-- Each offered main and side with its last day, a null name included.
SELECT option_name AS dish, group_name, max(menu_date) AS menu_date
FROM menu_history
WHERE is_available AND group_name IN ('Ana Yemek Seçimi', 'Yan Ürün Seçimi')
GROUP BY ALL
