-- DuckDB statement of crawl_quality_report: fetch, failure, body and item counts per playlist.
WITH r AS (SELECT DISTINCT playlist_id, page, fetched_at, http_status, body FROM playlist_pages),
f AS (SELECT playlist_id, http_status, body,
             http_status = 200 AND COALESCE(json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT', false) AS valid FROM r),
g AS (SELECT playlist_id, http_status, valid,
             from_json(CASE WHEN valid THEN body END, '{"items": [{"track": {"id": "VARCHAR"}}]}').items AS items FROM f),
c AS (
  SELECT playlist_id, COUNT(*) AS fetches,
         COUNT(*) FILTER (WHERE http_status <> 200) AS failed,
         COUNT(*) FILTER (WHERE http_status = 200 AND NOT valid) AS malformed,
         COUNT(*) FILTER (WHERE valid AND len(items) = 0) AS empty_pages,
         COALESCE(SUM(len(items)), 0) AS items,
         COALESCE(SUM(len(list_filter(items, lambda x: x.track IS NULL))), 0) AS null_tracks,
         COALESCE(SUM(len(list_filter(items, lambda x: x.track IS NOT NULL AND x.track.id IS NULL))), 0) AS null_ids
  FROM g GROUP BY playlist_id)
SELECT playlist_id, fetches, failed, malformed, empty_pages, CAST(items AS BIGINT), CAST(null_tracks AS BIGINT),
       CAST(null_ids AS BIGINT), CAST(items - null_tracks - null_ids AS BIGINT) AS kept
FROM c
