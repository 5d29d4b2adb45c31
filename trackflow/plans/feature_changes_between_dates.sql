-- DuckDB statement of feature_changes_between_dates: payloads whose features differ from the previous calendar date.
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
pairs AS (
  SELECT b.ds, b.entry_key,
    list_sort([x for x in [CASE WHEN CAST(a."danceability" AS DOUBLE) IS DISTINCT FROM CAST(b."danceability" AS DOUBLE) THEN 'danceability' END, CASE WHEN CAST(a."energy" AS DOUBLE) IS DISTINCT FROM CAST(b."energy" AS DOUBLE) THEN 'energy' END, CASE WHEN CAST(a."key" AS DOUBLE) IS DISTINCT FROM CAST(b."key" AS DOUBLE) THEN 'key' END, CASE WHEN CAST(a."loudness" AS DOUBLE) IS DISTINCT FROM CAST(b."loudness" AS DOUBLE) THEN 'loudness' END, CASE WHEN CAST(a."mode" AS DOUBLE) IS DISTINCT FROM CAST(b."mode" AS DOUBLE) THEN 'mode' END, CASE WHEN CAST(a."speechiness" AS DOUBLE) IS DISTINCT FROM CAST(b."speechiness" AS DOUBLE) THEN 'speechiness' END, CASE WHEN CAST(a."acousticness" AS DOUBLE) IS DISTINCT FROM CAST(b."acousticness" AS DOUBLE) THEN 'acousticness' END, CASE WHEN CAST(a."instrumentalness" AS DOUBLE) IS DISTINCT FROM CAST(b."instrumentalness" AS DOUBLE) THEN 'instrumentalness' END, CASE WHEN CAST(a."liveness" AS DOUBLE) IS DISTINCT FROM CAST(b."liveness" AS DOUBLE) THEN 'liveness' END, CASE WHEN CAST(a."valence" AS DOUBLE) IS DISTINCT FROM CAST(b."valence" AS DOUBLE) THEN 'valence' END, CASE WHEN CAST(a."tempo" AS DOUBLE) IS DISTINCT FROM CAST(b."tempo" AS DOUBLE) THEN 'tempo' END, CASE WHEN CAST(a."duration_ms" AS DOUBLE) IS DISTINCT FROM CAST(b."duration_ms" AS DOUBLE) THEN 'duration_ms' END, CASE WHEN CAST(a."time_signature" AS DOUBLE) IS DISTINCT FROM CAST(b."time_signature" AS DOUBLE) THEN 'time_signature' END] if x IS NOT NULL]) AS fields
  FROM flat b JOIN flat a
    ON a.entry_key = b.entry_key
   AND a.ds = strftime(CAST(strptime(b.ds, '%Y%m%d') AS DATE) - INTERVAL 1 DAY, '%Y%m%d'))
SELECT ds, entry_key, fields FROM pairs WHERE len(fields) > 0
