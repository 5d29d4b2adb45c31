-- DuckDB statement of playlist_items_explode: one row per listed track of every valid page.
WITH p AS (
  SELECT DISTINCT playlist_id, page, fetched_at, body FROM playlist_pages
  WHERE http_status = 200 AND json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT'),
d AS (
  SELECT playlist_id, page, fetched_at,
         from_json(body, '{"items": [{"track": {"id": "VARCHAR", "name": "VARCHAR"}}]}').items AS items
  FROM p),
e AS (
  SELECT playlist_id, page, fetched_at, items, unnest(generate_series(1, len(items))) AS i FROM d)
SELECT playlist_id, page, fetched_at, CAST(i - 1 AS INTEGER) AS item_pos,
       items[i].track.id AS track_id, items[i].track.name AS title
FROM e WHERE items[i].track IS NOT NULL AND items[i].track.id IS NOT NULL
