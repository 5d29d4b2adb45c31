-- DuckDB statement of catalog_title_history: each distinct title of each track with its write count and first and last write.
WITH p AS (
  SELECT DISTINCT pp.playlist_id, pp.page, pp.fetched_at, pp.body, pl.list_rank
  FROM playlist_pages pp JOIN playlists pl ON pp.playlist_id = pl.playlist_id
  WHERE pp.http_status = 200 AND json_type(CASE WHEN json_valid(pp.body) THEN pp.body END) = 'OBJECT'),
d AS (
  SELECT playlist_id, page, fetched_at, list_rank,
         from_json(body, '{"items": [{"track": {"id": "VARCHAR", "name": "VARCHAR"}}]}').items AS items
  FROM p),
e AS (SELECT *, unnest(generate_series(1, len(items))) AS i FROM d),
writes AS (
  SELECT playlist_id, page, fetched_at, list_rank, CAST(i - 1 AS INTEGER) AS item_pos,
         items[i].track.id AS track_id, items[i].track.name AS title
  FROM e WHERE items[i].track IS NOT NULL AND items[i].track.id IS NOT NULL)
SELECT track_id, title, COUNT(*) AS writes,
       (array_agg(fetched_at ORDER BY fetched_at, list_rank, page, item_pos))[1] AS first_seen,
       (array_agg(playlist_id ORDER BY fetched_at, list_rank, page, item_pos))[1] AS first_playlist_id,
       (array_agg(fetched_at ORDER BY fetched_at DESC, list_rank DESC, page DESC, item_pos DESC))[1] AS last_seen,
       (array_agg(playlist_id ORDER BY fetched_at DESC, list_rank DESC, page DESC, item_pos DESC))[1] AS last_playlist_id
FROM writes GROUP BY track_id, title
