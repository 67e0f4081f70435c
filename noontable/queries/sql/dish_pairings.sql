-- Mains and sides that share at least five baskets.
-- uses: lunches
SELECT main_name, side_name, pair_baskets, main_baskets, side_baskets, pair_baskets / main_baskets AS confidence,
       confidence * (SELECT count(DISTINCT (branch_id, menu_date, menu_slug)) FROM lunches) / side_baskets AS lift
FROM (SELECT main_name, side_name, count(*) AS pair_baskets FROM lunches GROUP BY ALL)
JOIN (SELECT main_name, count(DISTINCT (branch_id, menu_date, menu_slug)) AS main_baskets FROM lunches GROUP BY ALL)
    USING (main_name)
JOIN (SELECT side_name, count(DISTINCT (branch_id, menu_date, menu_slug)) AS side_baskets FROM lunches GROUP BY ALL)
    USING (side_name)
WHERE pair_baskets >= 5
