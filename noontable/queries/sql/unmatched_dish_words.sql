-- The words of dishes that no rule scores.
-- uses: offered_dishes, dish_components
SELECT word, count(DISTINCT dish) AS dish_count, count(DISTINCT (branch_id, menu_date, dish)) AS offer_count
FROM (
    SELECT dish, unnest(regexp_extract_all(lower(dish), '[\p{L}\p{M}]+')) AS word
    FROM dish_components
    WHERE protein_kcal = 0 AND carb_kcal = 0 AND standalone_kcal = 0
) JOIN offered_dishes USING (dish)
GROUP BY word
