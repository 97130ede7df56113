WITH runs AS (
    FROM path_views QUALIFY page_id IS DISTINCT FROM lag(page_id) OVER (PARTITION BY session_id ORDER BY place)
), routes AS (
    SELECT session_id, string_agg(page_id::VARCHAR, '>' ORDER BY place) AS route FROM runs GROUP BY session_id
)
SELECT
    row_number() OVER (ORDER BY count(*) DESC, route)::INT AS rank, route, count(*) AS sessions,
    count(*) FILTER (pays) AS paying_sessions
FROM routes JOIN sessions USING (session_id)
GROUP BY route HAVING count(*) >= 2 QUALIFY rank <= 100
