-- DuckDB statement of duplicate_feature_ids: ids that two or more flattened payloads of 20260215 resolve to.
WITH docs AS (SELECT * FROM feature_docs WHERE ds = '20260215' QUALIFY run_id = MAX(run_id) OVER ()),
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
SELECT id, COUNT(*) AS entries, list_sort(list(entry_key)) AS entry_keys FROM flat WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) >= 2
