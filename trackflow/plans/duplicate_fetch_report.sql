-- DuckDB statement of duplicate_fetch_report: page rows delivered two or more times.
SELECT playlist_id, page, fetched_at, MIN(http_status) AS http_status, COUNT(*) AS copies
FROM playlist_pages GROUP BY playlist_id, page, fetched_at HAVING COUNT(*) >= 2
