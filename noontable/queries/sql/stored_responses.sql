-- Every element of the responses of collected polls.
-- uses: distinct_polls
SELECT branch_id, created_at, r ->> 'user_id' AS user_id,
       if(json_type(r -> 'choice_index') IN ('BIGINT', 'UBIGINT'), TRY_CAST(r ->> 'choice_index' AS BIGINT), NULL)
           AS menu_index
FROM (SELECT branch_id, created_at, unnest(response_list) AS r FROM distinct_polls WHERE updated_at IS NOT NULL)
