-- The last try of each page, with what happened before it.
SELECT base_url, menu_date, count(*) AS page_count, count(*) FILTER (tries > 1) AS retried_pages,
       count(*) FILTER (http_status < 400 AND good_tries < tries) AS recovered_pages,
       count(*) FILTER (http_status IS NULL OR http_status >= 400) AS failed_pages
FROM (
    SELECT *, count(*) OVER page AS tries, count(*) FILTER (http_status < 400) OVER page AS good_tries
    FROM page_captures
    WINDOW page AS (PARTITION BY branch_id, menu_date, scraped_at, page_kind, menu_slug)
    QUALIFY capture_id = max(capture_id) OVER page
) LEFT JOIN branches USING (branch_id)
GROUP BY ALL
