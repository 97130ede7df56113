WITH split AS (
    SELECT line_id, [nullif(field, '\N') FOR field IN string_split(line_text, chr(9))] AS f FROM action_log_lines
), checked AS (
    SELECT
        line_id, f,
        CASE
            WHEN len(f) <> 13 THEN 'field_count'
            WHEN NOT regexp_full_match(f[1], '(19|2\d)\d\d-\d\d-\d\d') OR try_cast(f[1] AS DATE) IS NULL
                THEN 'bad_date'
            WHEN len([n FOR n IN [f[2], f[4], f[7], f[8], f[13]] IF NOT regexp_full_match(n, ' *\d{1,18} *')]) > 0
                THEN 'bad_number'
            ELSE 'loaded'
        END AS status
    FROM split
)
SELECT
    line_id, status, f[1] AS date, f[2]::BIGINT AS user_id, f[3] AS session_id, f[4]::BIGINT AS page_id,
    f[5] AS action_time, f[6] AS search_keyword, f[7]::BIGINT AS click_category_id,
    f[8]::BIGINT AS click_product_id, f[9] AS order_category_ids, f[10] AS order_product_ids,
    f[11] AS pay_category_ids, f[12] AS pay_product_ids, f[13]::BIGINT AS city_id
FROM (SELECT line_id, status, CASE WHEN status = 'loaded' THEN f END AS f FROM checked)
