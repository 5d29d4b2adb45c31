-- DuckDB statement of catalog_doc_entries: every member of every stored catalogue document, repeated keys kept.
WITH obj AS (SELECT path, body FROM catalog_docs WHERE json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT'),
m AS (SELECT path, json_keys(body) AS ks, json_extract(body, '$.*') AS vs FROM obj),
e AS (SELECT path, ks, vs, unnest(generate_series(1, len(ks))) AS i FROM m)
SELECT path, CAST(i - 1 AS INTEGER) AS pos, ks[i] AS track_id, json_extract_string(vs[i], '$') AS title FROM e
