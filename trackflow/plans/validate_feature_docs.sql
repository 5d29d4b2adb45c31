-- DuckDB statement of validate_feature_docs: feature documents whose body is not a JSON object, with the reason.
WITH v AS (SELECT path, ds, run_id, body, COALESCE(json_valid(body), false) AS ok FROM feature_docs)
SELECT path, ds, run_id, CASE WHEN NOT ok THEN 'not_json' ELSE 'not_object' END AS reason
FROM v WHERE NOT ok OR json_type(CASE WHEN ok THEN body END) <> 'OBJECT'
