WITH pooled AS (
    SELECT * FROM clean_events QUALIFY run_id = max(run_id) OVER (PARTITION BY event_id)
)
SELECT event_id, user_id, event_time, amount,
       count(*) OVER earlier AS prior_count,
       avg(amount) OVER earlier AS prior_mean,
       stddev_samp(amount) OVER earlier AS prior_stddev,
       (amount - prior_mean) / prior_stddev AS z_score
FROM pooled
WHERE event_type = 'purchase' AND amount IS NOT NULL
WINDOW earlier AS (PARTITION BY user_id ORDER BY event_time, event_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY prior_count >= 5 AND min(amount) OVER earlier < max(amount) OVER earlier AND z_score > 3
