-- Landing pages without error that lack their branch's token.
SELECT capture_id, branch_id, menu_date, scraped_at, final_url
FROM page_captures JOIN branches USING (branch_id)
WHERE page_kind = 'landing' AND http_status < 400 AND NOT contains(html, branch_token)
