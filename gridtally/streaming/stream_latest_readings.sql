-- The newest message of each zone and hour.
SELECT * FROM reading_updates
QUALIFY row_number() OVER (PARTITION BY zone_id, datetime_utc ORDER BY published_at DESC, update_id DESC) = 1
