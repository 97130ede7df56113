SELECT
    page_id, count(*) AS views, count(*) FILTER (place = 1) AS landings,
    count(*) FILTER (next_page IS NULL) AS exits,
    count(*) FILTER (place = 1 AND next_page IS NULL) AS bounces,
    count(*) FILTER (place = 1 AND pays) AS paying_landings,
    bounces / nullif(landings, 0) AS bounce_rate
FROM path_views JOIN sessions USING (session_id) GROUP BY page_id
