-- DuckDB statement of playlist_current_tracks: items of the latest valid fetch of every page of listed playlists.
WITH p AS (
  SELECT * FROM playlist_pages
  WHERE playlist_id IN (SELECT playlist_id FROM playlists)
    AND http_status = 200 AND json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT'),
l AS (SELECT * FROM p QUALIFY row_number() OVER (PARTITION BY playlist_id, page ORDER BY fetched_at DESC) = 1),
d AS (SELECT playlist_id, page, fetched_at,
             from_json(body, '{"items": [{"track": {"id": "VARCHAR", "name": "VARCHAR"}}]}').items AS items FROM l),
e AS (SELECT *, unnest(generate_series(1, len(items))) AS i FROM d)
SELECT playlist_id, page, CAST(i - 1 AS INTEGER) AS item_pos, items[i].track.id AS track_id,
       items[i].track.name AS title, fetched_at
FROM e WHERE items[i].track IS NOT NULL AND items[i].track.id IS NOT NULL
