-- The delays of each day's distinct events.
SELECT timezone('UTC', ts)::DATE AS event_date, count(*) AS event_count, sum(copies - 1)::BIGINT AS redeliveries,
       quantile_disc(delay, 0.5) AS p50_seconds, quantile_disc(delay, 0.99) AS p99_seconds, max(delay) AS max_seconds
FROM (
    SELECT event_id, ts, ceil((epoch_us(received_at) - epoch_us(ts)) / 1e6)::BIGINT AS delay, count(*) AS copies
    FROM reaction_events
    GROUP BY ALL
)
GROUP BY ALL
