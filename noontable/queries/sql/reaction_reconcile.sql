-- Reactions that only the latest read, or only the feed up to that read, shows as standing.
-- uses: reactions_extract, latest_good_reads
SELECT branch_id, message_ts, emoji_name, user_id,
       if(fetched_at IS NULL, 'events_only', 'payload_only') AS found_in, ts AS last_event_at
FROM reactions_extract
FULL JOIN (
    SELECT branch_id, message_ts, emoji_name, user_id, ts, action
    FROM reaction_events JOIN latest_good_reads USING (branch_id, message_ts)
    WHERE action IN ('add', 'remove') AND ts <= fetched_at AND emoji_name IS NOT NULL AND user_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY branch_id, message_ts, emoji_name, user_id
                               ORDER BY ts DESC, event_id DESC) = 1
) USING (branch_id, message_ts, emoji_name, user_id)
WHERE (fetched_at IS NOT NULL) != (action IS NOT DISTINCT FROM 'add')
