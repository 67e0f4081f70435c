-- The score of the first matching rule of each component.
-- uses: calorie_rule_hits
SELECT dish,
       coalesce(arg_min(kcal, rule_number) FILTER (is_match AND component = 'protein'), 0) AS protein_kcal,
       coalesce(arg_min(kcal, rule_number) FILTER (is_match AND component = 'carb'), 0) AS carb_kcal,
       coalesce(arg_min(kcal, rule_number) FILTER (is_match AND component = 'standalone'), 0) AS standalone_kcal
FROM calorie_rule_hits
GROUP BY dish
