-- DuckDB statement of track_playlist_reach: distinct playlists and first and last fetch per track.
WITH items AS (
  SELECT playlist_id, fetched_at,
         from_json(body, '{"items": [{"track": {"id": "VARCHAR"}}]}').items AS items
  FROM playlist_pages
  WHERE http_status = 200 AND json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT'),
t AS (SELECT playlist_id, fetched_at, unnest(items).track.id AS track_id FROM items)
SELECT track_id, COUNT(DISTINCT playlist_id) AS playlists, MIN(fetched_at) AS first_seen, MAX(fetched_at) AS last_seen
FROM t WHERE track_id IS NOT NULL GROUP BY track_id
