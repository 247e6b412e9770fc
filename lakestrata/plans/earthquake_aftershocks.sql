-- Each earthquake with the strongest stronger one of the 30 days before within 100 km, by comparing all pairs.
WITH events AS (
    SELECT event_id, event_time, magnitude, latitude, longitude FROM (
        SELECT * FROM ({flatten_earthquake_payloads}) WHERE event_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY loaded_at DESC NULLS LAST, record_hash DESC NULLS LAST) = 1
    )
    WHERE magnitude IS NOT NULL AND event_time IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
), pairs AS (
    SELECT e.event_id, m.event_id AS main_event_id, m.magnitude, m.event_time,
           2 * 6371 * asin(least(1, sqrt(sin(radians(m.latitude - e.latitude) / 2) ** 2
               + cos(radians(e.latitude)) * cos(radians(m.latitude)) * sin(radians(m.longitude - e.longitude) / 2) ** 2))) AS km
    FROM events e JOIN events m ON m.magnitude > e.magnitude AND m.event_time < e.event_time
        AND m.event_time >= e.event_time - INTERVAL 30 DAY
), main AS (
    SELECT * FROM pairs WHERE km <= 100
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY magnitude DESC, event_time, main_event_id) = 1
)
SELECT e.*, main_event_id, km AS distance_km, (SELECT count(*) FROM main c WHERE c.main_event_id = e.event_id) AS aftershocks_count
FROM events e LEFT JOIN main USING (event_id)
