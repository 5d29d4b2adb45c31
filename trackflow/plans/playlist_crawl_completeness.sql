-- DuckDB statement of playlist_crawl_completeness: whether every expected page of a playlist was fetched on a day.
WITH r AS (SELECT DISTINCT playlist_id, page, fetched_at, http_status, body FROM playlist_pages),
f AS (SELECT playlist_id, page, CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS fetch_date, body,
             http_status = 200 AND COALESCE(json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT', false) AS valid FROM r),
g AS (SELECT playlist_id, page, fetch_date, valid,
             from_json(CASE WHEN valid THEN body END, '{"limit": "BIGINT", "total": "BIGINT"}') AS doc FROM f),
days AS (
  SELECT playlist_id, fetch_date,
         CAST(CASE WHEN bool_or(valid) THEN GREATEST(COALESCE(MAX(CASE WHEN valid THEN
              ceil(CAST(doc.total AS DOUBLE) / NULLIF(CAST(doc."limit" AS DOUBLE), 0)) END), 1), 1) END AS BIGINT) AS pages_expected
  FROM g GROUP BY playlist_id, fetch_date)
SELECT d.playlist_id, d.fetch_date, d.pages_expected,
       (SELECT COUNT(DISTINCT page) FROM g WHERE g.valid AND g.playlist_id = d.playlist_id AND g.fetch_date = d.fetch_date) AS pages_ok,
       d.pages_expected IS NOT NULL AND d.pages_expected =
       (SELECT COUNT(DISTINCT page) FROM g WHERE g.valid AND g.playlist_id = d.playlist_id AND g.fetch_date = d.fetch_date
          AND g.page >= 0 AND g.page < d.pages_expected) AS complete
FROM days d
