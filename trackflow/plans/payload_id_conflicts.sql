-- DuckDB statement of payload_id_conflicts: entries of 20260215 whose payload id is missing, null or another id.
WITH docs AS (SELECT * FROM feature_docs WHERE ds = '20260215' QUALIFY run_id = MAX(run_id) OVER ()),
obj AS (SELECT path, body FROM docs WHERE json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT'),
fm AS (SELECT path, json_keys(body) AS ks, json_extract(body, '$.*') AS vs FROM obj),
fe AS (SELECT path, ks, vs, unnest(generate_series(1, len(ks))) AS i FROM fm),
entries AS (SELECT path, i AS pos, ks[i] AS entry_key, vs[i] AS payload FROM fe
            QUALIFY row_number() OVER (PARTITION BY path, ks[i] ORDER BY i DESC) = 1),
live AS (SELECT * FROM entries WHERE json_type(payload) <> 'NULL')
SELECT entry_key, CASE WHEN list_contains(json_keys(payload), 'id') THEN json_extract_string(payload, '$.id') END AS payload_id,
       CASE WHEN NOT list_contains(json_keys(payload), 'id') THEN 'missing_id'
            WHEN json_extract_string(payload, '$.id') IS NULL THEN 'null_id' ELSE 'other_id' END AS kind
FROM live
WHERE NOT list_contains(json_keys(payload), 'id') OR json_extract_string(payload, '$.id') IS DISTINCT FROM entry_key
