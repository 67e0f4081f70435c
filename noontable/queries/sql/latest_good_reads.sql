-- The rows of each message's newest read that is valid JSON with "ok" true.
SELECT branch_id, message_ts, fetched_at, TRY_CAST(payload AS JSON) AS payload
FROM reaction_payloads
WHERE (TRY_CAST(payload AS JSON) -> 'ok')::VARCHAR = 'true'
QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY branch_id, message_ts)
