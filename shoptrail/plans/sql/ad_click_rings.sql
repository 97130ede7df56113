WITH RECURSIVE slots AS (
    SELECT DISTINCT ad_id, date_trunc('second', click_time) AS second, user_id FROM clicks
), links AS (
    SELECT a.user_id AS one, b.user_id AS other FROM slots a JOIN slots b USING (ad_id, second)
    WHERE a.user_id <> b.user_id GROUP BY ALL HAVING count(*) >= 3
), labelled (user_id, ring_id) USING KEY (user_id) AS (
    SELECT DISTINCT one, one FROM links
    UNION ALL
    SELECT other, min(changed.ring_id)
    FROM labelled changed JOIN links ON one = changed.user_id JOIN recurring.labelled known ON known.user_id = other
    WHERE changed.ring_id < known.ring_id GROUP BY other
)
SELECT
    user_id, ring_id, count(*) OVER ring AS ring_size,
    count(*) FILTER (user_id IN (SELECT user_id FROM ad_banned_users)) OVER ring AS banned_members
FROM labelled WINDOW ring AS (PARTITION BY ring_id)
