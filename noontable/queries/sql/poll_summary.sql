-- The summary text of each tallied open poll.
-- uses: vote_tally, ballot_from_json
SELECT branch_id, created_at, menu_date, total_votes,
       if(total_votes > 0,
          concat(menu_date, ' — ', total_votes, ' votes', chr(10),
                 string_agg(concat(emoji, ' ', menu_type, ' ', votes), ' | ' ORDER BY votes DESC, menu_index)
                     FILTER (votes > 0)),
          concat('No votes — defaulting to the general menu (',
                 max(concat(emoji, ' ', menu_type)) FILTER (b.is_default), ')')) AS summary
FROM vote_tally JOIN ballot_from_json AS b USING (branch_id, created_at, menu_index)
GROUP BY branch_id, created_at, menu_date, total_votes
