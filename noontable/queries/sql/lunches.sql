-- Every main with every side of its menu-day.
-- uses: menu_dishes
SELECT branch_id, menu_date, menu_slug, m.dish AS main_name, s.dish AS side_name,
       round((m.base_price + m.surcharge + s.surcharge)::DECIMAL(18, 8), 2)::DOUBLE AS total_price,
       m.kcal + s.kcal AS approx_calories
FROM menu_dishes AS m JOIN menu_dishes AS s USING (branch_id, menu_date, menu_slug)
WHERE m.is_main AND NOT s.is_main
