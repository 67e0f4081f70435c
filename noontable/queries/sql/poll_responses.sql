-- Votes with the voter's display name and the chosen label.
-- uses: lowest_choices, open_entries
SELECT v.branch_id, created_at, user_id, coalesce(nullif(real_name, ''), nullif(u.name, ''), user_id) AS name,
       menu_index AS choice_index, choice
FROM lowest_choices AS v
JOIN open_entries USING (branch_id, created_at, menu_index)
LEFT JOIN chat_users AS u USING (user_id)
