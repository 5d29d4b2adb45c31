-- DuckDB statement of catalog_upsert: stored entries merged with the last title written by the whole crawl, with the side that supplied each row.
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
stored AS (
  SELECT ks[i] AS id, json_extract_string(vs[i], '$') AS title
  FROM (SELECT path, ks, vs, unnest(generate_series(1, len(ks))) AS i
        FROM (SELECT path, json_keys(body) AS ks, json_extract(body, '$.*') AS vs FROM catalog_docs))
  QUALIFY row_number() OVER (PARTITION BY path, ks[i] ORDER BY i DESC) = 1),
latest AS (
  SELECT track_id AS id, title FROM writes
  QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY fetched_at DESC, list_rank DESC, page DESC, item_pos DESC) = 1),
catalogue AS (
  SELECT id, title FROM latest UNION ALL SELECT id, title FROM stored WHERE id NOT IN (SELECT id FROM latest))
SELECT id, title, 'crawl' AS origin FROM latest
UNION ALL SELECT id, title, 'stored' AS origin FROM stored WHERE id NOT IN (SELECT id FROM latest)
