SELECT run_id, event_date, event_type,
       count(*) AS event_count,
       count(*) FILTER (if(event_type = 'search', product_id IS NOT NULL, product_id IS NULL)) AS bad_product,
       count(*) FILTER (if(event_type = 'search', search_query IS NULL, search_query IS NOT NULL)) AS bad_query,
       count(*) FILTER (if(event_type = 'purchase', amount IS NULL, amount IS NOT NULL)) AS bad_amount,
       count(*) FILTER (event_type = 'purchase' AND (amount < 10 OR amount > 500)) AS amount_out_of_range,
       count(*) FILTER (country IS NULL OR country NOT IN ('KR', 'US', 'JP', 'SG')) AS bad_country
FROM clean_events
GROUP BY ALL
