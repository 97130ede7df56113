WITH RECURSIVE appearances AS (
    SELECT DISTINCT session_id, user_id FROM user_visit_action WHERE user_id IS NOT NULL
), links AS (
    SELECT DISTINCT a.user_id AS one, b.user_id AS other FROM appearances a JOIN appearances b USING (session_id)
), labelled (user_id, group_id) USING KEY (user_id) AS (
    SELECT DISTINCT user_id, user_id FROM appearances
    UNION ALL
    SELECT other, min(changed.group_id)
    FROM labelled changed JOIN links ON one = changed.user_id JOIN recurring.labelled known ON known.user_id = other
    WHERE changed.group_id < known.group_id GROUP BY other
)
SELECT user_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM labelled
