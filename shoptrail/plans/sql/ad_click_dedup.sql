SELECT DISTINCT * FROM ad_clicks
