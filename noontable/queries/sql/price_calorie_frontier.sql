-- The priced lunches that no other lunch of the branch-day beats.
-- uses: lunches
SELECT l.*
FROM lunches AS l
ANTI JOIN lunches AS o
    ON o.branch_id = l.branch_id AND o.menu_date = l.menu_date
    AND o.total_price <= l.total_price AND o.approx_calories <= l.approx_calories
    AND (o.total_price < l.total_price OR o.approx_calories < l.approx_calories)
WHERE l.total_price IS NOT NULL
