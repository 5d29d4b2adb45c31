-- DuckDB statement of playlist_track_changes: tracks added or removed since a playlist's previous crawl day.
WITH p AS (
  SELECT * FROM playlist_pages
  WHERE playlist_id IN (SELECT playlist_id FROM playlists)
    AND http_status = 200 AND json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT'),
d AS (SELECT playlist_id, CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS fetch_date,
             from_json(body, '{"items": [{"track": {"id": "VARCHAR"}}]}').items AS items FROM p),
days AS (SELECT DISTINCT playlist_id, fetch_date FROM d),
pairs AS (SELECT playlist_id, fetch_date, lag(fetch_date) OVER (PARTITION BY playlist_id ORDER BY fetch_date) AS prev_date FROM days),
s AS (SELECT DISTINCT playlist_id, fetch_date, track_id
      FROM (SELECT playlist_id, fetch_date, unnest(items).track.id AS track_id FROM d) WHERE track_id IS NOT NULL)
SELECT q.playlist_id, q.fetch_date, a.track_id, 'added' AS change
FROM pairs q JOIN s a ON a.playlist_id = q.playlist_id AND a.fetch_date = q.fetch_date
WHERE q.prev_date IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM s b WHERE b.playlist_id = q.playlist_id AND b.fetch_date = q.prev_date AND b.track_id = a.track_id)
UNION ALL
SELECT q.playlist_id, q.fetch_date, b.track_id, 'removed' AS change
FROM pairs q JOIN s b ON b.playlist_id = q.playlist_id AND b.fetch_date = q.prev_date
WHERE NOT EXISTS (
  SELECT 1 FROM s a WHERE a.playlist_id = q.playlist_id AND a.fetch_date = q.fetch_date AND a.track_id = b.track_id)
