-- The terms that the other statements in this folder build on. Each of them is run after this WITH clause.
WITH log_rows AS (
    SELECT
        *,
        CASE WHEN regexp_full_match(date, '(19|2\d)\d\d-\d\d-\d\d') THEN try_cast(date AS DATE) END AS log_day,
        CASE WHEN regexp_full_match(action_time, '(19|2\d)\d\d-\d\d-\d\d ([01]?\d|2[0-3]):[0-5]\d:[0-5]\d')
            THEN try_strptime(action_time, '%Y-%m-%d %H:%M:%S') END AS time,
        nullif(search_keyword, '') AS keyword,
        list_transform(
            [order_category_ids, order_product_ids, pay_category_ids, pay_product_ids],
            lambda ids: [
                try_cast(trim(piece) AS BIGINT) FOR piece IN string_split(coalesce(ids, ''), ',')
                IF regexp_full_match(piece, ' *\d{1,18} *')
            ]
        ) AS lists
    FROM user_visit_action
), actions AS (
    SELECT
        * EXCLUDE (lists),
        lists[1] AS ordered_categories, lists[2] AS ordered_products,
        lists[3] AS paid_categories, lists[4] AS paid_products,
        len(lists[1]) + len(lists[2]) > 0 AS is_order,
        len(lists[3]) + len(lists[4]) > 0 AS is_payment
    FROM log_rows
), sessions AS (
    SELECT
        session_id, min(user_id) AS user_id, min(time) AS start_time, max(time) AS end_time,
        coalesce(date_diff('second', min(time), max(time)), 0) AS visit_length,
        count(*) AS step_length, bool_or(is_payment) AS pays
    FROM actions WHERE session_id IS NOT NULL GROUP BY session_id
), path_views AS (
    SELECT
        session_id, time, page_id, is_payment, row_number() OVER path AS place,
        lead(page_id) OVER path AS next_page, lead(time) OVER path AS next_time
    FROM actions WHERE session_id IS NOT NULL AND time IS NOT NULL AND page_id IS NOT NULL
    WINDOW path AS (PARTITION BY session_id ORDER BY time, page_id, is_payment DESC)
), category_events AS (
    SELECT session_id, log_day, time, click_category_id AS category_id, 'click' AS kind
    FROM actions WHERE click_category_id IS NOT NULL AND click_product_id IS NOT NULL
    UNION ALL SELECT session_id, log_day, time, unnest(ordered_categories), 'order' FROM actions
    UNION ALL SELECT session_id, log_day, time, unnest(paid_categories), 'pay' FROM actions
), product_moves AS (
    SELECT
        click_product_id AS src,
        lead(click_product_id) OVER (PARTITION BY session_id ORDER BY time, click_product_id) AS dst
    FROM actions WHERE session_id IS NOT NULL AND time IS NOT NULL AND click_product_id IS NOT NULL
    QUALIFY src <> dst
), credited_clicks AS (
    SELECT search.keyword, click.time, click.click_product_id, click.click_category_id
    FROM (FROM actions WHERE click_product_id IS NOT NULL AND time IS NOT NULL AND session_id IS NOT NULL) click
    ASOF JOIN (
        SELECT session_id, time, min(keyword) AS keyword
        FROM actions WHERE keyword IS NOT NULL AND time IS NOT NULL GROUP BY session_id, time
    ) search ON click.session_id = search.session_id AND click.time >= search.time
), products AS (
    SELECT
        product_id, product_name,
        CASE WHEN json_type(info, '$.product_status') IN ('VARCHAR', 'BIGINT', 'UBIGINT')
            THEN info ->> '$.product_status' END AS product_status
    FROM (SELECT *, CASE WHEN json_valid(extend_info) THEN extend_info END AS info FROM product_info)
), task_values AS (
    SELECT
        task_id, name, nullif(document ->> ('$.' || name || '[0]'), '') AS value,
        coalesce(json_type(document) = 'OBJECT', false)
            AND coalesce(json_type(document, '$.' || name), 'NULL') IN ('NULL', 'ARRAY')
            AND coalesce(json_type(document, '$.' || name || '[0]'), 'NULL')
                IN ('NULL', 'VARCHAR', 'BIGINT', 'UBIGINT')
            AND CASE
                WHEN value IS NULL THEN true
                WHEN name LIKE '%Date'
                    THEN regexp_full_match(value, '(19|2\d)\d\d-\d\d-\d\d') AND try_cast(value AS DATE) IS NOT NULL
                WHEN name LIKE '%Age' THEN regexp_full_match(value, ' *\d{1,18} *')
                ELSE true
            END AS sound,
        nullif([piece FOR piece IN string_split(value, ',') IF piece <> ''], []) AS texts,
        nullif([try_cast(trim(piece) AS BIGINT) FOR piece IN texts IF regexp_full_match(piece, ' *\d{1,18} *')], []) AS ids
    FROM (
        SELECT
            task_id, CASE WHEN json_valid(task_param) THEN task_param END AS document,
            unnest([
                'startDate', 'endDate', 'startAge', 'endAge', 'professionals', 'cities', 'sex', 'keywords',
                'categoryIds', 'targetPageFlow'
            ]) AS name
        FROM task
    )
), valid_tasks AS (
    SELECT
        task_id,
        try_cast(max(value) FILTER (name = 'startDate') AS DATE) AS start_date,
        try_cast(max(value) FILTER (name = 'endDate') AS DATE) AS end_date,
        max(ids[1]) FILTER (name = 'startAge') AS start_age,
        max(ids[1]) FILTER (name = 'endAge') AS end_age,
        max(texts) FILTER (name = 'professionals') AS professionals,
        max(texts) FILTER (name = 'cities') AS cities,
        max(value) FILTER (name = 'sex') AS sex,
        max(texts) FILTER (name = 'keywords') AS keywords,
        max(ids) FILTER (name = 'categoryIds') AS category_ids,
        max(ids) FILTER (name = 'targetPageFlow') AS target_page_flow,
        task_type
    FROM task_values JOIN task USING (task_id) GROUP BY task_id, task_type HAVING bool_and(sound)
), task_actions AS (
    SELECT task_id, actions.*
    FROM actions JOIN valid_tasks
        ON log_day BETWEEN coalesce(start_date, DATE '1900-01-01') AND coalesce(end_date, DATE '2999-12-31')
), task_views AS (
    SELECT
        task_id, session_id, time, page_id,
        row_number() OVER path AS place, lead(page_id) OVER path AS next_page
    FROM task_actions SEMI JOIN (FROM valid_tasks WHERE target_page_flow IS NOT NULL) USING (task_id)
    WHERE session_id IS NOT NULL AND time IS NOT NULL AND page_id IS NOT NULL
    WINDOW path AS (PARTITION BY task_id, session_id ORDER BY time, page_id)
), flow_pages AS (
    SELECT task_id, task_type, step::INT AS step, target_page_flow[step] AS page, target_page_flow[step + 1] AS next
    FROM (SELECT *, generate_subscripts(target_page_flow, 1) AS step FROM valid_tasks)
), candidates AS (
    -- "verdicts" has an element per filter, which is null where the task does not set it.
    SELECT
        s.*, t.task_type, u.age, u.professional, u.city, u.sex,
        [
            CASE WHEN start_age + end_age IS NOT NULL THEN (u.age BETWEEN start_age AND end_age) IS TRUE END,
            CASE WHEN professionals IS NOT NULL THEN list_contains(professionals, u.professional) IS TRUE END,
            CASE WHEN cities IS NOT NULL THEN list_contains(cities, u.city) IS TRUE END,
            CASE WHEN t.sex IS NOT NULL THEN (u.sex = t.sex) IS TRUE END,
            CASE WHEN keywords IS NOT NULL THEN list_has_any(keywords, searched) END,
            CASE WHEN category_ids IS NOT NULL THEN list_has_any(category_ids, clicked) END
        ] AS verdicts
    FROM (
        SELECT
            task_id, session_id, min(user_id) AS user_id, min(time) AS start_time,
            coalesce(date_diff('second', min(time), max(time)), 0) AS visit_length, count(*) AS step_length,
            list_sort(list_distinct(list(keyword))) AS searched,
            list_sort(list_distinct(list(click_category_id))) AS clicked
        FROM task_actions WHERE session_id IS NOT NULL GROUP BY task_id, session_id
    ) s JOIN user_info u USING (user_id) JOIN valid_tasks t USING (task_id)
), cohorts AS (
    FROM candidates WHERE NOT list_contains(verdicts, false)
), buckets (measure, bucket, low, high) AS (
    VALUES
        ('all', 'all', 0, NULL),
        ('visit_length', '1s_3s', 1, 3), ('visit_length', '4s_6s', 4, 6), ('visit_length', '7s_9s', 7, 9),
        ('visit_length', '10s_30s', 10, 30), ('visit_length', '30s_60s', 31, 60),
        ('visit_length', '1m_3m', 61, 180), ('visit_length', '3m_10m', 181, 600),
        ('visit_length', '10m_30m', 601, 1800), ('visit_length', '30m', 1801, NULL),
        ('step_length', '1_3', 1, 3), ('step_length', '4_6', 4, 6), ('step_length', '7_9', 7, 9),
        ('step_length', '10_30', 10, 30), ('step_length', '30_60', 31, 60), ('step_length', '60', 61, NULL)
), histograms AS (
    SELECT
        t.task_id, t.task_type, measure, bucket,
        count(*) FILTER (
            if(measure = 'visit_length', visit_length, step_length) BETWEEN low AND coalesce(high, 1e18)
        ) AS session_count
    FROM (SELECT task_id, task_type, unnest((SELECT list(buckets) FROM buckets), recursive := true) FROM valid_tasks) t
    LEFT JOIN cohorts USING (task_id) GROUP BY ALL
), length_stats AS (
    SELECT task_id, task_type, total AS session_count, COLUMNS('_ratio$')
    FROM (
        SELECT
            task_id, task_type, measure || '_' || bucket || '_ratio' AS name,
            max(session_count) OVER (PARTITION BY task_id) AS total,
            ((200 * session_count + total) // nullif(2 * total, 0)) / 100 AS share
        FROM histograms
    ) PIVOT (
        max(share) FOR name IN (
            visit_length_1s_3s_ratio, visit_length_4s_6s_ratio, visit_length_7s_9s_ratio,
            visit_length_10s_30s_ratio, visit_length_30s_60s_ratio, visit_length_1m_3m_ratio,
            visit_length_3m_10m_ratio, visit_length_10m_30m_ratio, visit_length_30m_ratio,
            step_length_1_3_ratio, step_length_4_6_ratio, step_length_7_9_ratio,
            step_length_10_30_ratio, step_length_30_60_ratio, step_length_60_ratio
        )
    )
), quotas AS (
    SELECT *, least(session_count, floor(session_count / day_sessions * per_day))::BIGINT AS quota
    FROM (
        SELECT
            *, (sum(session_count) OVER (PARTITION BY task_id, start_day))::BIGINT AS day_sessions,
            100 // count(DISTINCT start_day) OVER (PARTITION BY task_id) AS per_day
        FROM (
            SELECT task_id, start_time::DATE AS start_day, hour(start_time)::INT AS start_hour, count(*) AS session_count
            FROM cohorts WHERE start_time IS NOT NULL GROUP BY ALL
        )
    )
), samples AS (
    SELECT
        c.task_id, task_type, start_day, start_hour,
        row_number() OVER (
            PARTITION BY c.task_id, start_day, start_hour ORDER BY md5('42:' || session_id), session_id
        )::INT AS draw,
        session_count AS hour_sessions, session_id, strftime(c.start_time, '%Y-%m-%d %H:%M:%S') AS start_time,
        array_to_string(nullif(searched, []), ',') AS search_keywords,
        array_to_string(nullif(clicked, []), ',') AS click_category_ids
    FROM cohorts c JOIN quotas q
        ON c.task_id = q.task_id AND c.start_time::DATE = start_day AND hour(c.start_time) = start_hour
    QUALIFY draw <= quota
), details AS (
    SELECT
        task_id, user_id, session_id, page_id, action_time, search_keyword, click_category_id, click_product_id,
        order_category_ids, order_product_ids, pay_category_ids, pay_product_ids
    FROM task_actions
), cohort_events AS (
    SELECT task_id, user_id, category_events.*
    FROM category_events JOIN cohorts USING (session_id) JOIN valid_tasks USING (task_id)
    WHERE log_day BETWEEN coalesce(start_date, log_day) AND coalesce(end_date, log_day)
), category_ranks AS (
    SELECT
        task_id,
        row_number() OVER (
            PARTITION BY task_id ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id
        )::INT AS rank,
        category_id, click_count, order_count, pay_count
    FROM (
        SELECT
            task_id, category_id, count(*) FILTER (kind = 'click') AS click_count,
            count(*) FILTER (kind = 'order') AS order_count, count(*) FILTER (kind = 'pay') AS pay_count
        FROM cohort_events GROUP BY ALL
    )
), clicks AS (
    SELECT
        *, strftime(click_time, '%Y-%m-%d') AS date, user_id IN (SELECT user_id FROM ad_banned_users) AS banned
    FROM ad_clicks WHERE click_time IS NOT NULL AND user_id IS NOT NULL AND ad_id IS NOT NULL
), province_leaders AS (
    SELECT
        date, province, row_number() OVER (PARTITION BY date, province ORDER BY count(*) DESC, ad_id)::INT AS rank,
        ad_id, count(*) AS click_count
    FROM clicks WHERE NOT banned GROUP BY date, province, ad_id QUALIFY rank <= 3
), decoded_messages AS (
    WITH documents AS (
        SELECT message_id, CASE WHEN json_valid(payload) THEN payload END AS document FROM ad_click_messages
    ), checked AS (
        SELECT
            *,
            CASE
                WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
                WHEN try_strptime(document ->> 'click_time', '%Y-%m-%d %H:%M:%S') IS NULL OR NOT regexp_full_match(
                    document ->> 'click_time', '(19|2\d)\d\d-\d\d-\d\d ([01]?\d|2[0-3]):[0-5]\d:[0-5]\d'
                ) THEN 'bad_time'
                WHEN (
                    regexp_full_match(document ->> 'user_id', ' *\d{1,18} *')
                    AND regexp_full_match(document ->> 'ad_id', ' *\d{1,18} *')
                ) IS NOT TRUE THEN 'bad_id'
                ELSE 'ok'
            END AS status
        FROM documents
    )
    SELECT
        message_id, status, try_strptime(click ->> 'click_time', '%Y-%m-%d %H:%M:%S') AS click_time,
        CASE WHEN json_type(click, 'province') = 'VARCHAR' THEN click ->> 'province' END AS province,
        CASE WHEN json_type(click, 'city') = 'VARCHAR' THEN click ->> 'city' END AS city,
        (click ->> 'user_id')::BIGINT AS user_id, (click ->> 'ad_id')::BIGINT AS ad_id
    FROM (SELECT message_id, status, CASE WHEN status = 'ok' THEN document END AS click FROM checked)
)
