-- DuckDB statement of feature_delivery_report: documents, rejections, entries, null payloads and lateness per run.
WITH d AS (
  SELECT *, json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT' AS accepted FROM feature_docs),
members AS (
  SELECT path, ds, run_id, ks[i] AS k, vs[i] AS v, i
  FROM (SELECT path, ds, run_id, ks, vs, unnest(generate_series(1, len(ks))) AS i
        FROM (SELECT path, ds, run_id, json_keys(body) AS ks, json_extract(body, '$.*') AS vs
              FROM (SELECT * FROM d WHERE accepted)))
  QUALIFY row_number() OVER (PARTITION BY path, ks[i] ORDER BY i DESC) = 1),
e AS (SELECT ds, run_id, COUNT(*) AS entries, COUNT(*) FILTER (WHERE json_type(v) = 'NULL') AS null_payloads
      FROM members GROUP BY ds, run_id),
r AS (SELECT ds, run_id, COUNT(*) AS docs, COUNT(*) FILTER (WHERE NOT COALESCE(accepted, false)) AS rejected,
             MAX(written_at) AS last_written FROM d GROUP BY ds, run_id)
SELECT r.ds, r.run_id, r.docs, r.rejected, COALESCE(e.entries, 0) AS entries, COALESCE(e.null_payloads, 0) AS null_payloads,
       CAST(date_diff('day', CAST(strptime(r.ds, '%Y%m%d') AS DATE), CAST(r.last_written AT TIME ZONE 'UTC' AS DATE)) AS INTEGER) AS late_days,
       r.run_id < MAX(r.run_id) OVER (PARTITION BY r.ds) AS superseded
FROM r LEFT JOIN e USING (ds, run_id)
