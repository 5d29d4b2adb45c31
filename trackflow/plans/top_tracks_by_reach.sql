-- DuckDB statement of top_tracks_by_reach: the hundred tracks in the most distinct playlists, with current titles.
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
  FROM e WHERE items[i].track IS NOT NULL AND items[i].track.id IS NOT NULL),
pages AS (
  SELECT playlist_id, from_json(body, '{"items": [{"track": {"id": "VARCHAR"}}]}').items AS items
  FROM playlist_pages
  WHERE http_status = 200 AND json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT'),
reach AS (
  SELECT track_id, COUNT(DISTINCT playlist_id) AS playlists
  FROM (SELECT playlist_id, unnest(items).track.id AS track_id FROM pages) WHERE track_id IS NOT NULL GROUP BY track_id),
latest AS (
  SELECT track_id, title FROM writes
  QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY fetched_at DESC, list_rank DESC, page DESC, item_pos DESC) = 1),
ranked AS (
  SELECT CAST(row_number() OVER (ORDER BY playlists DESC, track_id) AS INTEGER) AS rank, track_id, playlists
  FROM reach)
SELECT r.rank, r.track_id, r.playlists, l.title FROM ranked r LEFT JOIN latest l USING (track_id) WHERE r.rank <= 100
