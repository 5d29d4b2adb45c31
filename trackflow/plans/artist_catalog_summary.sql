-- DuckDB statement of artist_catalog_summary: latest name, distinct tracks and playlists per artist id.
WITH p AS (
  SELECT playlist_id, page, fetched_at,
         from_json(body, '{"items": [{"track": {"id": "VARCHAR", "artists": [{"id": "VARCHAR", "name": "VARCHAR"}]}}]}').items AS items
  FROM playlist_pages WHERE http_status = 200 AND json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT'),
e AS (SELECT *, unnest(generate_series(1, len(items))) AS i FROM p),
t AS (SELECT playlist_id, page, fetched_at, i AS item_pos, items[i].track AS track FROM e
      WHERE items[i].track IS NOT NULL AND items[i].track.id IS NOT NULL),
a AS (SELECT *, unnest(generate_series(1, len(track.artists))) AS j FROM t),
x AS (SELECT playlist_id, page, fetched_at, item_pos, j, track.id AS track_id,
             track.artists[j].id AS artist_id, track.artists[j].name AS name FROM a WHERE track.artists[j].id IS NOT NULL)
SELECT artist_id,
       (array_agg(name ORDER BY fetched_at DESC, playlist_id DESC, page DESC, item_pos DESC, j DESC))[1] AS name,
       COUNT(DISTINCT track_id) AS tracks, COUNT(DISTINCT playlist_id) AS playlists
FROM x GROUP BY artist_id
