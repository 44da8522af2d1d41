WITH visits AS (
    SELECT run_id, user_id, country, count(*) AS events FROM clean_events WHERE country IS NOT NULL GROUP BY ALL
),
usual AS (SELECT run_id, user_id, first(country ORDER BY events DESC, country) AS country FROM visits GROUP BY ALL),
compared AS (SELECT *, lag(country) OVER (PARTITION BY user_id ORDER BY run_id) AS earlier_country FROM usual)
SELECT run_id, count(*) AS located_users, count(earlier_country) AS returning_users,
       count(*) FILTER (earlier_country <> country) AS moved_users,
       moved_users / nullif(returning_users, 0) AS moved_share
FROM compared
GROUP BY run_id
