-- The first entry of each integer index of every ballot.
-- uses: distinct_polls
SELECT branch_id, created_at, menu_date, message_ts, menu_index, e ->> 'menu_slug' AS menu_slug,
       e ->> 'type' AS menu_type, e ->> 'emoji' AS emoji,
       row_number() OVER (PARTITION BY branch_id, created_at
                          ORDER BY (e -> 'default')::VARCHAR IS DISTINCT FROM 'true', menu_index) = 1 AS is_default,
       e ->> '$.main.name' AS main_name, e ->> '$.main.option_id' AS main_option_id,
       (e ->> '$.main.extra_price')::DOUBLE AS main_extra_price,
       e ->> '$.side.name' AS side_name, e ->> '$.side.option_id' AS side_option_id,
       (e ->> '$.side.extra_price')::DOUBLE AS side_extra_price,
       (e ->> 'total_price')::DOUBLE AS total_price, (e ->> 'approx_calories')::BIGINT AS approx_calories,
       e ->> 'menu_url' AS menu_url, e ->> 'label' AS label
FROM (
    SELECT *, TRY_CAST(e ->> 'index' AS BIGINT) AS menu_index
    FROM (
        SELECT branch_id, created_at, menu_date, message_ts, unnest(menu_list) AS e,
               generate_subscripts(menu_list, 1) AS place
        FROM distinct_polls
    )
    WHERE json_type(e -> 'index') IN ('BIGINT', 'UBIGINT')
    QUALIFY place = min(place) OVER (PARTITION BY branch_id, created_at, menu_index)
)
