-- The named mains and sides of offered menus.
SELECT *, option_name AS dish, group_name = 'Ana Yemek Seçimi' AS is_main,
       coalesce(option_extra_price, 0) AS surcharge
FROM menu_history
WHERE is_available AND group_name IN ('Ana Yemek Seçimi', 'Yan Ürün Seçimi') AND option_name IS NOT NULL
