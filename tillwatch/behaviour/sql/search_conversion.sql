WITH credited AS (
    SELECT *,
           last_value(CASE WHEN event_type = 'search'
                           THEN trim(regexp_replace(lower(coalesce(search_query, '')), '[ \t\n\v\f\r]+', ' ', 'g'), ' ')
                      END IGNORE NULLS) OVER so_far AS search_term
    FROM clean_events
    WINDOW so_far AS (PARTITION BY run_id, user_id, session_id ORDER BY event_time, event_id)
)
SELECT run_id, search_term,
       count(*) FILTER (event_type = 'search') AS search_count,
       count(DISTINCT user_id) FILTER (event_type = 'search') AS user_count,
       count(*) FILTER (event_type = 'purchase') AS purchase_count,
       round(coalesce(sum(amount) FILTER (event_type = 'purchase'), 0), 2) AS revenue
FROM credited
WHERE search_term IS NOT NULL
GROUP BY run_id, search_term
