-- DuckDB statement of classify_genres: cleaned rows of 20260215 scored by walking every tree of the production forest (recursive), soft vote, ties to the lower genre index.
WITH RECURSIVE p AS (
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
  FROM live),
cleaned AS (SELECT c.id, c.title, f.danceability, f.energy, f."key", f.loudness, f.mode, f.speechiness, f.acousticness,
       f.instrumentalness, f.liveness, f.valence, f.tempo, f.duration_ms, f.time_signature
FROM catalogue c JOIN flat f ON f.id = c.id),
x AS (SELECT row_number() OVER () AS rid, * FROM cleaned WHERE "danceability" IS NOT NULL AND "energy" IS NOT NULL AND "key" IS NOT NULL AND "loudness" IS NOT NULL AND "mode" IS NOT NULL AND "speechiness" IS NOT NULL AND "acousticness" IS NOT NULL AND "instrumentalness" IS NOT NULL AND "liveness" IS NOT NULL AND "valence" IS NOT NULL AND "tempo" IS NOT NULL AND "duration_ms" IS NOT NULL AND "time_signature" IS NOT NULL),
vals AS (
  UNPIVOT (SELECT rid, CAST("danceability" AS DOUBLE) AS "danceability", CAST("energy" AS DOUBLE) AS "energy", CAST("key" AS DOUBLE) AS "key", CAST("loudness" AS DOUBLE) AS "loudness", CAST("mode" AS DOUBLE) AS "mode", CAST("speechiness" AS DOUBLE) AS "speechiness", CAST("acousticness" AS DOUBLE) AS "acousticness", CAST("instrumentalness" AS DOUBLE) AS "instrumentalness", CAST("liveness" AS DOUBLE) AS "liveness", CAST("valence" AS DOUBLE) AS "valence", CAST("tempo" AS DOUBLE) AS "tempo", CAST("duration_ms" AS DOUBLE) AS "duration_ms", CAST("time_signature" AS DOUBLE) AS "time_signature", CAST(43 AS DOUBLE) AS popularity FROM x)
  ON COLUMNS(* EXCLUDE (rid)) INTO NAME feature VALUE v),
nodes AS (SELECT DISTINCT tree_id, node_id, feature, threshold, left_id, right_id, class_weights
          FROM genre_forest WHERE model_id = 'genre_rf_2025_11'),
walk(rid, tree_id, node_id) AS (
  SELECT x.rid, t.tree_id, 0 FROM x, (SELECT DISTINCT tree_id FROM nodes) t
  UNION ALL
  SELECT w.rid, w.tree_id, CASE WHEN v.v <= n.threshold THEN n.left_id ELSE n.right_id END
  FROM walk w
  JOIN nodes n ON n.tree_id = w.tree_id AND n.node_id = w.node_id AND n.feature IS NOT NULL
  JOIN vals v ON v.rid = w.rid AND v.feature = n.feature),
votes AS (
  SELECT w.rid, c AS cls, SUM(n.class_weights[c + 1] / list_sum(n.class_weights)) AS total
  FROM walk w JOIN nodes n ON n.tree_id = w.tree_id AND n.node_id = w.node_id AND n.feature IS NULL,
       range(0, 10) r(c)
  GROUP BY w.rid, c),
winner AS (
  SELECT rid, MIN(cls) FILTER (WHERE total >= best - 1e-9) AS cls
  FROM (SELECT rid, cls, total, MAX(total) OVER (PARTITION BY rid) AS best FROM votes) GROUP BY rid)
SELECT x.id, x.title, ['blues', 'classical', 'country', 'edm', 'hip hop', 'jazz', 'metal', 'pop', 'r&b', 'rock'][w.cls + 1] AS genre FROM x JOIN winner w USING (rid)
