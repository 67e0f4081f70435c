-- Each open poll, with the first step that it lacks.
-- uses: open_entries, latest_good_reads
SELECT branch_id, created_at, menu_date, posted_at, read_at,
       CASE WHEN entries IS NULL THEN 'no_ballot'
            WHEN message_ts IS NULL THEN if(posted_at IS NULL, 'not_posted', 'not_attached')
            WHEN read_at IS NULL THEN if(tries IS NULL, 'not_read', 'reads_failed')
            WHEN read_at < timezone('UTC', menu_date + TIME '08:30') THEN 'read_early'
            ELSE 'ready' END AS status
FROM (SELECT DISTINCT branch_id, created_at, menu_date, message_ts FROM polls WHERE updated_at IS NULL)
LEFT JOIN (SELECT branch_id, created_at, count(*) AS entries FROM open_entries GROUP BY ALL)
    USING (branch_id, created_at)
LEFT JOIN (SELECT branch_id, created_at, max(posted_at) AS posted_at FROM poll_messages GROUP BY ALL)
    USING (branch_id, created_at)
LEFT JOIN (SELECT branch_id, message_ts, count(*) AS tries FROM reaction_payloads GROUP BY ALL)
    USING (branch_id, message_ts)
LEFT JOIN (SELECT DISTINCT branch_id, message_ts, fetched_at AS read_at FROM latest_good_reads)
    USING (branch_id, message_ts)
