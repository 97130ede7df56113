FROM ad_clicks
