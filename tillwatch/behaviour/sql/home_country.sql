WITH homes AS (
    SELECT *,
           CASE WHEN regexp_full_match(split_part(user_id, '_', 2), '[0-9]+')
                THEN ['SG', 'KR', 'US', 'JP'][right(split_part(user_id, '_', 2), 9)::INT % 4 + 1]
           END AS home_country
    FROM clean_events
)
SELECT run_id, user_id, home_country,
       count(*) FILTER (event_type = 'purchase') AS purchase_count,
       CASE WHEN home_country IS NOT NULL
            THEN count(*) FILTER (event_type = 'purchase' AND country <> home_country)
       END AS away_purchase_count
FROM homes
GROUP BY run_id, user_id, home_country
