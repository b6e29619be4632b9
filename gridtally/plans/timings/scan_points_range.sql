-- The points of uncached CSV runs in 2024.
SELECT * FROM run_points
WHERE point_time >= TIMESTAMP '2024-01-01'
  AND point_time < TIMESTAMP '2025-01-01'
  AND (tag_format = 'csv' OR tag_api = 'baseline')
  AND tag_cache IS DISTINCT FROM 'True'
