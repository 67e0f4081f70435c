-- Option ids with several rows in a menu-day. Values are wrapped in lists so that null counts as one.
SELECT branch_id, menu_date, menu_slug, option_id, count(*) AS row_count,
       count(DISTINCT scraped_at) AS load_count,
       CASE WHEN count(DISTINCT [option_name]) > 1 THEN 'name'
            WHEN count(DISTINCT [option_extra_price, menu_base_price]) > 1 THEN 'price'
            ELSE 'repeat' END AS conflict
FROM menu_history
WHERE option_id IS NOT NULL
GROUP BY branch_id, menu_date, menu_slug, option_id
HAVING count(*) > 1
