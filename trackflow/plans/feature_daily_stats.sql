-- DuckDB statement of feature_daily_stats: count, mean, sample deviation, minimum and maximum of every feature per run date.
WITH docs AS (SELECT * FROM feature_docs WHERE ds BETWEEN '20260202' AND '20260215'
              QUALIFY run_id = MAX(run_id) OVER (PARTITION BY ds)),
obj AS (SELECT path, ds, body FROM docs WHERE json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT'),
fm AS (SELECT path, ds, json_keys(body) AS ks, json_extract(body, '$.*') AS vs FROM obj),
fe AS (SELECT path, ds, ks, vs, unnest(generate_series(1, len(ks))) AS i FROM fm),
entries AS (SELECT path, ds, i AS pos, ks[i] AS entry_key, vs[i] AS payload FROM fe
            QUALIFY row_number() OVER (PARTITION BY path, ks[i] ORDER BY i DESC) = 1),
live AS (SELECT * FROM entries WHERE json_type(payload) <> 'NULL'),
flat AS (
  SELECT ds, entry_key,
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
long AS (
  SELECT ds, 'danceability' AS feature, CAST("danceability" AS DOUBLE) AS v FROM flat
  UNION ALL SELECT ds, 'energy' AS feature, CAST("energy" AS DOUBLE) AS v FROM flat
  UNION ALL SELECT ds, 'key' AS feature, CAST("key" AS DOUBLE) AS v FROM flat
  UNION ALL SELECT ds, 'loudness' AS feature, CAST("loudness" AS DOUBLE) AS v FROM flat
  UNION ALL SELECT ds, 'mode' AS feature, CAST("mode" AS DOUBLE) AS v FROM flat
  UNION ALL SELECT ds, 'speechiness' AS feature, CAST("speechiness" AS DOUBLE) AS v FROM flat
  UNION ALL SELECT ds, 'acousticness' AS feature, CAST("acousticness" AS DOUBLE) AS v FROM flat
  UNION ALL SELECT ds, 'instrumentalness' AS feature, CAST("instrumentalness" AS DOUBLE) AS v FROM flat
  UNION ALL SELECT ds, 'liveness' AS feature, CAST("liveness" AS DOUBLE) AS v FROM flat
  UNION ALL SELECT ds, 'valence' AS feature, CAST("valence" AS DOUBLE) AS v FROM flat
  UNION ALL SELECT ds, 'tempo' AS feature, CAST("tempo" AS DOUBLE) AS v FROM flat
  UNION ALL SELECT ds, 'duration_ms' AS feature, CAST("duration_ms" AS DOUBLE) AS v FROM flat
  UNION ALL SELECT ds, 'time_signature' AS feature, CAST("time_signature" AS DOUBLE) AS v FROM flat)
SELECT ds, feature, COUNT(v) AS n, AVG(v) AS mean, STDDEV_SAMP(v) AS stddev, MIN(v) AS min, MAX(v) AS max
FROM long GROUP BY ds, feature
