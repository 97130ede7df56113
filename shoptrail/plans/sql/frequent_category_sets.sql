WITH RECURSIVE baskets AS (
    SELECT DISTINCT session_id, category_id FROM category_events WHERE kind = 'click' AND session_id IS NOT NULL
), total AS (
    SELECT count(DISTINCT session_id) AS n FROM baskets
), held AS (
    SELECT DISTINCT session_id, []::BIGINT[] AS items FROM baskets
    UNION ALL
    SELECT session_id, list_append(items, category_id)
    FROM held JOIN baskets USING (session_id)
    WHERE len(items) = 0 OR category_id > items[-1]
    QUALIFY count(*) OVER (PARTITION BY items, category_id) >= (SELECT greatest(10, (n + 499) // 500) FROM total)
)
SELECT
    array_to_string(items, ',') AS category_ids, len(items)::INT AS set_size, count(*) AS sessions,
    count(*) / (SELECT n FROM total) AS support
FROM held WHERE len(items) > 0 GROUP BY items
