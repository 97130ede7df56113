WITH moments AS (
    SELECT DISTINCT unnest([start_time, date_trunc('hour', start_time)]) AS moment FROM sessions
), levels AS (
    SELECT moment, count(session_id) AS open_now, count(*) FILTER (start_time = moment) AS started
    FROM moments LEFT JOIN sessions ON moment BETWEEN start_time AND end_time
    WHERE moment IS NOT NULL GROUP BY moment
)
SELECT
    date_trunc('hour', moment) AS hour_start, sum(started)::BIGINT AS sessions_started,
    max(open_now) AS peak_open, first(moment ORDER BY open_now DESC, moment) AS peak_time
FROM levels GROUP BY ALL
