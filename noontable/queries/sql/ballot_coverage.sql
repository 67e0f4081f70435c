-- The tracked menu-days that have a lunch, against the slugs on the same day's ballots.
-- uses: lunches, ballot_from_json
SELECT branch_id, menu_date, count(is_offered) AS offered_menus, count(is_listed) AS ballot_menus,
       count(*) - count(is_listed) AS left_out, count(*) - count(is_offered) AS not_offered
FROM (
    SELECT DISTINCT branch_id, menu_date, menu_slug, true AS is_offered
    FROM lunches SEMI JOIN menu_types USING (menu_slug)
) FULL JOIN (
    SELECT DISTINCT branch_id, menu_date, menu_slug, true AS is_listed FROM ballot_from_json WHERE menu_slug IS NOT NULL
) USING (branch_id, menu_date, menu_slug)
GROUP BY ALL
