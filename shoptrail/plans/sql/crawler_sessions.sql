SELECT session_id, user_id, burst AS peak_actions, time AS peak_start, step_length
FROM (
    SELECT
        session_id, time,
        count(*) OVER (
            PARTITION BY session_id ORDER BY time RANGE BETWEEN CURRENT ROW AND INTERVAL 59 SECONDS FOLLOWING
        ) AS burst
    FROM actions WHERE time IS NOT NULL
) JOIN sessions USING (session_id)
WHERE burst >= 30 QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY burst DESC, time) = 1
