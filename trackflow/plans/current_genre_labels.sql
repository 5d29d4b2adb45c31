-- DuckDB statement of current_genre_labels: one current canonical genre label per track.
WITH latest AS (
  SELECT *, lower(trim(genre, ' ' || chr(9) || chr(10) || chr(13))) AS g
  FROM genre_labels QUALIFY labeled_at = MAX(labeled_at) OVER (PARTITION BY track_id)),
idx AS (SELECT track_id, labeled_at, g,
  list_position(['blues','classical','country','edm','hip hop','jazz','metal','pop','r&b','rock'], g) - 1 AS gi FROM latest)
SELECT track_id, MIN(g) AS genre, CAST(MIN(gi) AS INTEGER) AS genre_index, labeled_at
FROM idx GROUP BY track_id, labeled_at
HAVING COUNT(*) FILTER (WHERE gi IS NULL) = 0 AND MIN(gi) = MAX(gi)
