-- Every dish with every rule, and whether the rule matches it.
-- uses: offered_dishes, calorie_rules
SELECT dish, component, rule_number, kcal, regexp_matches(lower(dish), keywords) AS is_match
FROM (SELECT DISTINCT dish FROM offered_dishes), calorie_rules
