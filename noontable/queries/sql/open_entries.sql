-- The ballot entries of open polls, each with its label less the leading number.
-- uses: ballot_from_json
SELECT *, regexp_replace(label, '^' || menu_index || '\. ', '') AS choice
FROM ballot_from_json SEMI JOIN (FROM polls WHERE updated_at IS NULL) USING (branch_id, created_at)
