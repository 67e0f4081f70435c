-- Runs of priced days with one price.
-- uses: menu_days
SELECT branch_id, menu_slug, valid_from, lead(valid_from) OVER menu AS valid_to, base_price,
       lag(base_price) OVER menu AS previous_price, observed_days
FROM (
    SELECT branch_id, menu_slug, base_price, min(menu_date) AS valid_from, count(*) AS observed_days
    FROM (
        SELECT *, row_number() OVER (PARTITION BY branch_id, menu_slug ORDER BY menu_date)
                  - row_number() OVER (PARTITION BY branch_id, menu_slug, base_price ORDER BY menu_date) AS run
        FROM menu_days
        WHERE base_price IS NOT NULL
    )
    GROUP BY branch_id, menu_slug, base_price, run
)
WINDOW menu AS (PARTITION BY branch_id, menu_slug ORDER BY valid_from)
