-- The offered mains and sides, with their menu's type.
SELECT branch_id, menu_date, menu_slug, menu_type, emoji, menu_name, menu_base_price, menu_url, group_name,
       option_id, option_name, option_extra_price
FROM menu_history LEFT JOIN menu_types USING (menu_slug)
WHERE is_available AND group_name IN ('Ana Yemek Seçimi', 'Yan Ürün Seçimi')
