-- Event counts per branch and quarter hour.
-- uses: human_actions
SELECT branch_id, to_timestamp(epoch_us(ts) // 900000000 * 900) AS window_start,
       count(*) FILTER (action = 'add') AS add_count, count(*) FILTER (action = 'remove') AS remove_count,
       count(*) FILTER (epoch_us(received_at) - epoch_us(ts) > 300000000) AS late_count
FROM human_actions
GROUP BY ALL
