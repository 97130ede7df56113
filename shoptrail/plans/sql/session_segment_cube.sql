SELECT
    coalesce(nullif(concat_ws(
        ',', if(grouping(sex) = 0, 'sex', NULL), if(grouping(age_band) = 0, 'age_band', NULL),
        if(grouping(professional) = 0, 'professional', NULL)
    ), ''), 'all') AS grouped_by,
    sex, age_band, professional, count(*) AS sessions, count(DISTINCT user_id) AS users,
    count(*) FILTER (pays) AS paying_sessions,
    avg(visit_length) AS mean_visit_length, avg(step_length) AS mean_step_length
FROM sessions JOIN (SELECT *, floor(age / 10)::BIGINT * 10 AS age_band FROM user_info) USING (user_id)
GROUP BY CUBE (sex, age_band, professional) HAVING count(*) > 0
