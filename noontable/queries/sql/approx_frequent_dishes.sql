-- Dishes with at least one row in 500.
-- uses: offered_dishes
SELECT dish, count(*) AS approx_rows, (SELECT count(*) FROM offered_dishes) AS total_rows
FROM offered_dishes
GROUP BY dish
HAVING 500 * count(*) >= (SELECT count(*) FROM offered_dishes)
