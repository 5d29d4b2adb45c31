-- DuckDB statement of label_disagreement_report: tracks whose canonical human labels name two or more genres.
WITH d AS (SELECT DISTINCT track_id, genre, labeled_by, labeled_at FROM genre_labels),
n AS (SELECT track_id, lower(trim(genre, ' ' || chr(9) || chr(10) || chr(13))) AS g FROM d),
v AS (SELECT * FROM n WHERE g IN ('blues','classical','country','edm','hip hop','jazz','metal','pop','r&b','rock'))
SELECT track_id, list_sort(list_distinct(list(g))) AS genres, COUNT(*) AS labels
FROM v GROUP BY track_id HAVING COUNT(DISTINCT g) >= 2
