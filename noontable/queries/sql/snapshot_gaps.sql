-- Runs of expected working days without rows.
SELECT branch_id, min(menu_date) AS gap_start, max(menu_date) AS gap_end, count(*) AS missing_days,
       bool_or(is_last) AS is_ongoing
FROM (
    SELECT branch_id, menu_date, is_stored,
           count(is_stored) OVER (PARTITION BY branch_id ORDER BY menu_date) AS run,
           menu_date = max(menu_date) OVER (PARTITION BY branch_id) AS is_last
    FROM (
        SELECT branch_id,
               unnest(generate_series(
                   coalesce((SELECT min(menu_date) FROM menu_history AS h WHERE h.branch_id = b.branch_id),
                            (SELECT min(menu_date) FROM menu_history)),
                   (SELECT max(menu_date) FROM menu_history), INTERVAL 1 DAY))::DATE AS menu_date
        FROM branches AS b
    )
    LEFT JOIN (SELECT DISTINCT branch_id, menu_date, true AS is_stored FROM menu_history) USING (branch_id, menu_date)
    WHERE isodow(menu_date) <= 5
)
WHERE is_stored IS NULL
GROUP BY branch_id, run
