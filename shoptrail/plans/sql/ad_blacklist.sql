SELECT
    user_id, min(date)::DATE AS first_offence_day, count(*) AS offences, max(n) AS max_clicks,
    banned AS already_banned
FROM (SELECT date, user_id, ad_id, banned, count(*) AS n FROM clicks GROUP BY ALL HAVING n >= 20)
GROUP BY user_id, banned
