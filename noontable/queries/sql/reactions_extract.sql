-- Each emoji and user of the latest good reads.
-- uses: latest_good_reads
SELECT DISTINCT branch_id, message_ts, emoji_name, user_id, fetched_at
FROM (
    SELECT *, reaction ->> 'name' AS emoji_name, unnest(reaction ->> '$.users[*]') AS user_id
    FROM (SELECT *, unnest(json_extract(payload, '$.reactions[*]')) AS reaction FROM latest_good_reads)
)
WHERE emoji_name IS NOT NULL AND user_id IS NOT NULL
