-- The fixed parts of each ballot's announcement.
-- uses: ballot_from_json
SELECT branch_id, created_at, menu_date, concat('🍽️ Bugünün öğle menüsü seçenekleri — ', menu_date, ' 🍽️') AS heading,
       (dayofyear(menu_date) - 1) % 7 + 1 AS motivation_number,
       coalesce(string_agg(label, chr(10) ORDER BY menu_index), '') AS menu_lines,
       '<' || base_url || '|menüye git>' AS link,
       max(concat(emoji, ' ', menu_type)) FILTER (is_default) AS default_menu
FROM ballot_from_json LEFT JOIN branches USING (branch_id)
GROUP BY branch_id, created_at, menu_date, base_url
