-- DuckDB statement of feature_lookup_coverage: whether each catalogue track of 20260215 has a non-null payload.
WITH p AS (
  SELECT DISTINCT pp.playlist_id, pp.page, pp.fetched_at, pp.body, pl.list_rank
  FROM playlist_pages pp JOIN playlists pl ON pp.playlist_id = pl.playlist_id
  WHERE pp.fetched_at < TIMESTAMPTZ '2026-02-16 00:00:00+00' AND pp.http_status = 200 AND json_type(CASE WHEN json_valid(pp.body) THEN pp.body END) = 'OBJECT'),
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
  SELECT id, title FROM latest UNION ALL SELECT id, title FROM stored WHERE id NOT IN (SELECT id FROM latest)),
docs AS (SELECT * FROM feature_docs WHERE ds = '20260215' QUALIFY run_id = MAX(run_id) OVER ()),
obj AS (SELECT path, body FROM docs WHERE json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT'),
fm AS (SELECT path, json_keys(body) AS ks, json_extract(body, '$.*') AS vs FROM obj),
fe AS (SELECT path, ks, vs, unnest(generate_series(1, len(ks))) AS i FROM fm),
entries AS (SELECT path, i AS pos, ks[i] AS entry_key, vs[i] AS payload FROM fe
            QUALIFY row_number() OVER (PARTITION BY path, ks[i] ORDER BY i DESC) = 1),
live AS (SELECT * FROM entries WHERE json_type(payload) <> 'NULL'),
flat AS (
  SELECT entry_key,
         CASE WHEN list_contains(json_keys(payload), 'id') THEN json_extract_string(payload, '$.id') ELSE entry_key END AS id,
         TRY_CAST(json_extract_string(payload, '$.danceability') AS DOUBLE) AS danceability,
         TRY_CAST(json_extract_string(payload, '$.energy') AS DOUBLE) AS energy,
         TRY_CAST(json_extract_string(payload, '$.key') AS BIGINT) AS "key",
         TRY_CAST(json_extract_string(payload, '$.loudness') AS DOUBLE) AS loudness,
         TRY_CAST(json_extract_string(payload, '$.mode') AS BIGINT) AS mode,
         TRY_CAST(json_extract_string(payload, '$.speechiness') AS DOUBLE) AS speechiness,
         TRY_CAST(json_extract_string(payload, '$.acousticness') AS DOUBLE) AS acousticness,
         TRY_CAST(json_extract_string(payload, '$.instrumentalness') AS DOUBLE) AS instrumentalness,
         TRY_CAST(json_extract_string(payload, '$.liveness') AS DOUBLE) AS liveness,
         TRY_CAST(json_extract_string(payload, '$.valence') AS DOUBLE) AS valence,
         TRY_CAST(json_extract_string(payload, '$.tempo') AS DOUBLE) AS tempo,
         TRY_CAST(json_extract_string(payload, '$.duration_ms') AS BIGINT) AS duration_ms,
         TRY_CAST(json_extract_string(payload, '$.time_signature') AS BIGINT) AS time_signature
  FROM live)
SELECT c.id, c.title, COALESCE(bool_or(json_type(e.payload) <> 'NULL'), false) AS has_features
FROM catalogue c LEFT JOIN entries e ON e.entry_key = c.id GROUP BY c.id, c.title
