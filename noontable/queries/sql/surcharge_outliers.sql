-- Observed surcharges far above their option's median.
SELECT *, median(option_extra_price) OVER name AS median_extra_price, count(*) OVER name AS observation_count
FROM (
    SELECT DISTINCT branch_id, menu_date, menu_slug, option_name, option_extra_price
    FROM menu_history
    WHERE is_available AND option_name IS NOT NULL AND option_extra_price IS NOT NULL
)
WINDOW name AS (PARTITION BY option_name)
QUALIFY observation_count >= 5 AND round(option_extra_price - 3 * median_extra_price, 3) > 10
