SELECT
    *, listed_banned_users / nullif(listed_users, 0) AS precision,
    listed_banned_users / nullif(banned_users, 0) AS recall
FROM (
    SELECT
        threshold, count(DISTINCT user_id) FILTER (click_count >= threshold) AS listed_users,
        count(DISTINCT user_id) FILTER (click_count >= threshold AND banned) AS listed_banned_users,
        count(DISTINCT user_id) FILTER (banned) AS banned_users
    FROM (
        SELECT user_id, banned, count(*) AS click_count, unnest([2, 3, 5, 10, 15, 20, 30, 50, 100]) AS threshold
        FROM clicks GROUP BY date, user_id, ad_id, banned
    ) GROUP BY threshold
)
