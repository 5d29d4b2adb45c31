-- DuckDB statement of playlist_chart_history: each track's days, entries and places in each listed playlist.
WITH p AS (
  SELECT playlist_id, page, fetched_at, CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS day,
         from_json(body, '{"items": [{"track": {"id": "VARCHAR"}}]}').items AS items
  FROM playlist_pages
  WHERE playlist_id IN (SELECT playlist_id FROM playlists)
    AND http_status = 200 AND json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT'),
days AS (SELECT playlist_id, day, row_number() OVER (PARTITION BY playlist_id ORDER BY day) AS n
         FROM (SELECT DISTINCT playlist_id, day FROM p)),
held AS (SELECT d.playlist_id, d.n, d.day, p.page, arg_max({'items': p.items}, p.fetched_at).items AS items
         FROM days d JOIN p ON p.playlist_id = d.playlist_id AND p.day <= d.day
         GROUP BY d.playlist_id, d.n, d.day, p.page),
placed AS (SELECT *, coalesce(sum(coalesce(len(items), 0)) OVER (
             PARTITION BY playlist_id, n ORDER BY page ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before FROM held),
tracks AS (SELECT playlist_id, n, day, track_id, min(before + pos) AS place
           FROM (SELECT playlist_id, n, day, before, unnest(items).track.id AS track_id, generate_subscripts(items, 1) AS pos FROM placed)
           WHERE track_id IS NOT NULL GROUP BY playlist_id, n, day, track_id),
marked AS (SELECT *, lag(n) OVER (PARTITION BY playlist_id, track_id ORDER BY n) AS previous FROM tracks),
ends AS (SELECT playlist_id, max(n) AS last_n FROM days GROUP BY playlist_id)
SELECT playlist_id, track_id, min(day) AS first_day, max(day) AS last_day, count(*) AS days,
       count(*) FILTER (previous IS NULL OR previous < n - 1) AS entries,
       CAST(min(place) AS BIGINT) AS best_place, CAST(min(place) FILTER (n = last_n) AS BIGINT) AS latest_place
FROM marked JOIN ends USING (playlist_id) GROUP BY playlist_id, track_id
