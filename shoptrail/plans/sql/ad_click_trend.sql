SELECT date, strftime(click_time, '%H') AS hour, strftime(click_time, '%M') AS minute, ad_id, count(*) AS click_count
FROM clicks WHERE NOT banned GROUP BY ALL
