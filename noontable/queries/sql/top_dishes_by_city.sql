-- The ten mains with the greatest vote share in each city.
-- uses: collected_entries
SELECT city, row_number() OVER (PARTITION BY city ORDER BY vote_share DESC, votes DESC, main_name) AS dish_rank,
       main_name, appearances, votes, possible_votes, vote_share
FROM (
    SELECT city, main_name, count(*) AS appearances, sum(e.votes)::BIGINT AS votes,
           sum(total_votes)::BIGINT AS possible_votes, sum(e.votes) / sum(total_votes) AS vote_share
    FROM collected_entries AS e LEFT JOIN branches USING (branch_id)
    WHERE total_votes > 0 AND main_name IS NOT NULL
    GROUP BY city, main_name
)
WHERE appearances >= 3
QUALIFY dish_rank <= 10
