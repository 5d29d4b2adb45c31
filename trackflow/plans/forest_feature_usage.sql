-- DuckDB statement of forest_feature_usage: split nodes, trees and threshold range per forest and feature.
SELECT model_id, feature, COUNT(*) AS splits, COUNT(DISTINCT tree_id) AS trees,
       MIN(threshold) AS min_threshold, MAX(threshold) AS max_threshold
FROM genre_forest WHERE feature IS NOT NULL GROUP BY model_id, feature
