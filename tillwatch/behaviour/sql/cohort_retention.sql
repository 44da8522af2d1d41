WITH dated AS (
    SELECT user_id, event_type, date_trunc('week', event_date)::DATE AS event_week,
           date_trunc('week', min(event_date) OVER (PARTITION BY user_id))::DATE AS cohort_week
    FROM clean_events
),
sizes AS (SELECT cohort_week, count(DISTINCT user_id) AS cohort_size FROM dated GROUP BY cohort_week)
SELECT cohort_week, ((event_week - cohort_week) // 7)::INT AS weeks_since, cohort_size,
       count(DISTINCT user_id) AS active_users,
       count(DISTINCT user_id) FILTER (event_type = 'purchase') AS buying_users,
       active_users / cohort_size AS retention_rate
FROM dated JOIN sizes USING (cohort_week)
GROUP BY cohort_week, weeks_since, cohort_size
