SELECT
    date, province, city, ad_id, count(*) AS old_count, count(*) FILTER (NOT banned) AS new_count,
    if(new_count = 0, 'delete', 'update') AS change
FROM clicks GROUP BY date, province, city, ad_id HAVING new_count < old_count
