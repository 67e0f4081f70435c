-- Each ballot entry against the latest snapshot that is not after its day.
-- uses: ballot_from_json
SELECT branch_id, created_at, menu_index, snapshot_date, total_price,
       round((base_price + main_surcharge + side_surcharge)::DECIMAL(18, 8), 2)::DOUBLE AS expected_price,
       CASE WHEN menu_rows = 0 THEN 'no_menu'
            WHEN main_surcharge IS NULL OR side_surcharge IS NULL THEN 'option_missing'
            WHEN total_price IS NULL OR expected_price IS NULL THEN 'no_price'
            WHEN abs(total_price - expected_price) > 0.005 THEN 'price_differs' ELSE 'ok' END AS status
FROM (
    SELECT b.branch_id, created_at, menu_index, d.menu_date AS snapshot_date, total_price,
           count(h.menu_slug) AS menu_rows, min(menu_base_price) AS base_price,
           min(coalesce(option_extra_price, 0))
               FILTER (group_name = 'Ana Yemek Seçimi' AND option_id = main_option_id) AS main_surcharge,
           min(coalesce(option_extra_price, 0))
               FILTER (group_name = 'Yan Ürün Seçimi' AND option_id = side_option_id) AS side_surcharge
    FROM ballot_from_json AS b
    ASOF LEFT JOIN (SELECT DISTINCT branch_id, menu_date FROM menu_history) AS d
        ON b.branch_id = d.branch_id AND b.menu_date >= d.menu_date
    LEFT JOIN (FROM menu_history WHERE is_available) AS h
        ON h.branch_id = b.branch_id AND h.menu_date = d.menu_date AND h.menu_slug = b.menu_slug
    GROUP BY ALL
)
