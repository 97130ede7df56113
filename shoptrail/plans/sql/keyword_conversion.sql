SELECT
    keyword, sum(n)::BIGINT AS searches, count(*) AS sessions,
    count(*) FILTER (EXISTS (
        FROM actions a WHERE a.session_id = s.session_id AND a.click_product_id IS NOT NULL AND a.time >= s.earliest
    )) AS clicking_sessions,
    count(*) FILTER (pays) AS paying_sessions, paying_sessions / count(*) AS pay_rate
FROM (
    SELECT *, EXISTS (FROM actions a WHERE a.session_id = u.session_id AND a.is_payment AND a.time >= u.earliest) AS pays
    FROM (
        SELECT session_id, keyword, count(*) AS n, min(time) AS earliest
        FROM actions WHERE session_id IS NOT NULL AND time IS NOT NULL AND keyword IS NOT NULL GROUP BY ALL
    ) u
) s
GROUP BY keyword
