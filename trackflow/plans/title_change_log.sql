-- DuckDB statement of title_change_log: every write whose title differs from the previous write of its track.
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
SELECT track_id, playlist_id, page, fetched_at, item_pos, old_title, title AS new_title FROM (
  SELECT *, lag(title) OVER o AS old_title, row_number() OVER o AS n FROM writes
  WINDOW o AS (PARTITION BY track_id ORDER BY fetched_at, list_rank, page, item_pos))
WHERE n > 1 AND old_title IS DISTINCT FROM title
