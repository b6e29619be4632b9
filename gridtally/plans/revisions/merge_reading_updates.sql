-- The readings after the newest message of each zone-hour has replaced its rows.
WITH newest AS (
    SELECT * FROM reading_updates
    QUALIFY row_number() OVER (PARTITION BY zone_id, datetime_utc ORDER BY published_at DESC, update_id DESC) = 1
)
SELECT * EXCLUDE (update_id, published_at), 'updated' AS action
FROM newest SEMI JOIN readings USING (zone_id, datetime_utc)
UNION ALL
SELECT * EXCLUDE (update_id, published_at), 'inserted'
FROM newest ANTI JOIN readings USING (zone_id, datetime_utc)
UNION ALL
SELECT *, 'kept'
FROM readings ANTI JOIN newest USING (zone_id, datetime_utc)
