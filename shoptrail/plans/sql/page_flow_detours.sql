SELECT
    task_id, step, from_page, to_page,
    row_number() OVER (PARTITION BY task_id, step ORDER BY views DESC, went_to NULLS FIRST)::INT AS rank,
    went_to, views, share
FROM (
    SELECT
        f.task_id, step, page AS from_page, next AS to_page, next_page AS went_to, count(*) AS views,
        count(*) / sum(count(*)) OVER (PARTITION BY f.task_id, step) AS share
    FROM flow_pages f JOIN task_views v ON f.task_id = v.task_id AND page = page_id
    WHERE task_type = 'page' AND next IS NOT NULL GROUP BY f.task_id, step, page, next, next_page
) WHERE went_to IS DISTINCT FROM to_page QUALIFY rank <= 5
