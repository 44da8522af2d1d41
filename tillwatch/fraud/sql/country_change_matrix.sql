SELECT run_id, prev_country, country AS current_country, count(*) AS change_count,
       count(DISTINCT user_id) AS user_count, count(*) FILTER (country = earlier_country) AS return_count
FROM $flagged_purchases
WHERE country_changed
GROUP BY ALL
