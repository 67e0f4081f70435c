-- The result message of each tallied open poll.
-- uses: vote_tally, ballot_from_json
SELECT branch_id, created_at, menu_date,
       concat_ws(chr(10),
           concat('🍽️ Öğle Yemeği sonuçları — ', menu_date, '  (', total_votes, ' oy)'),
           string_agg(concat(caption, ' ', repeat('.', dots), ' ', votes), chr(10) ORDER BY votes DESC, menu_index),
           first(concat('Kazanan: ', emoji, ' ', menu_type) ORDER BY votes DESC, is_default DESC, menu_index)
       ) AS message
FROM (
    SELECT b.*, votes, total_votes, concat(emoji, ' ', menu_type, ' — ', main_name, ' + ', side_name) AS caption,
           7 + max(length(caption)) OVER (PARTITION BY branch_id, created_at) - length(caption) AS dots
    FROM vote_tally JOIN ballot_from_json AS b USING (branch_id, created_at, menu_index)
)
GROUP BY branch_id, created_at, menu_date, total_votes
