-- Dishes matched, matched first and scored by each rule.
-- uses: calorie_rules, calorie_rule_hits, dish_components
SELECT component, rule_number, count(dish) AS matched_dishes, count(*) FILTER (is_first) AS first_dishes,
       count(*) FILTER (is_first AND (component != 'standalone' OR protein_kcal + carb_kcal = 0)) AS used_dishes
FROM calorie_rules
LEFT JOIN (
    SELECT *, rule_number = min(rule_number) OVER (PARTITION BY dish, component) AS is_first
    FROM calorie_rule_hits JOIN dish_components USING (dish)
    WHERE is_match
) USING (component, rule_number)
GROUP BY component, rule_number
