SELECT run_id, short_time, high_amount, country_changed, count(*) AS purchase_count,
       count(DISTINCT user_id) AS user_count, round(coalesce(sum(amount), 0), 2) AS total_amount
FROM $flagged_purchases
GROUP BY ALL
