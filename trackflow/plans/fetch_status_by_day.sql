-- DuckDB statement of fetch_status_by_day: page fetches per UTC day and HTTP status, repeats counted once.
SELECT CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS fetch_date, http_status,
       COUNT(*) AS fetches, COUNT(DISTINCT playlist_id) AS playlists
FROM (SELECT DISTINCT playlist_id, page, fetched_at, http_status FROM playlist_pages)
GROUP BY 1, 2
