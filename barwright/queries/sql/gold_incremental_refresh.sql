WITH series AS (SELECT * EXCLUDE (update_id) FROM updated_silver)
SELECT * FROM {indicators}
