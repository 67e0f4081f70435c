-- Each add and remove once, except those of bots.
SELECT DISTINCT *
FROM reaction_events ANTI JOIN bots USING (user_id)
WHERE action IN ('add', 'remove')
