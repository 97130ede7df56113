WITH turns AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY received_time, click_id) AS turn FROM clicks
), counted AS (
    SELECT *, row_number() OVER (PARTITION BY user_id, ad_id, date ORDER BY turn) AS n FROM turns
), judged AS (
    SELECT *, min(turn) FILTER (n = 20) OVER (PARTITION BY user_id) AS blocking_turn FROM counted
)
SELECT
    user_id, count(*) FILTER (turn <= coalesce(blocking_turn, turn)) AS accepted_clicks,
    count(*) FILTER (turn > blocking_turn) AS refused_clicks,
    max(click_id) FILTER (turn = blocking_turn) AS blocking_click_id,
    max(received_time) FILTER (turn = blocking_turn) AS blocked_at
FROM judged GROUP BY user_id
