SELECT date, province, city, ad_id, count(*) AS click_count FROM clicks WHERE NOT banned GROUP BY ALL
