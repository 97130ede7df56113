FROM (
    SELECT task_id, if(measure = 'all', 'session_count', measure || '_' || bucket) AS name, session_count AS n
    FROM histograms WHERE task_id = 1
) PIVOT (
    max(n) FOR name IN (
        session_count, visit_length_1s_3s, visit_length_4s_6s, visit_length_7s_9s, visit_length_10s_30s,
        visit_length_30s_60s, visit_length_1m_3m, visit_length_3m_10m, visit_length_10m_30m, visit_length_30m,
        step_length_1_3, step_length_4_6, step_length_7_9, step_length_10_30, step_length_30_60, step_length_60
    )
)
