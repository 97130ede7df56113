WITH RECURSIVE total AS (
    SELECT count(DISTINCT session_id) AS n FROM path_views
), held AS (
    SELECT DISTINCT session_id, []::BIGINT[] AS pages, 0::BIGINT AS ends_at FROM path_views
    UNION ALL
    SELECT session_id, list_append(pages, page_id), min(place)
    FROM held JOIN path_views USING (session_id)
    WHERE place > ends_at AND len(pages) < 5
    GROUP BY session_id, pages, page_id
    QUALIFY count(*) OVER (PARTITION BY pages, page_id) >= (SELECT greatest(5, (n + 19) // 20) FROM total)
)
SELECT
    array_to_string(pages, '>') AS page_sequence, len(pages)::INT AS sequence_length, count(*) AS sessions,
    count(*) / (SELECT n FROM total) AS support
FROM held WHERE len(pages) >= 2 GROUP BY pages
