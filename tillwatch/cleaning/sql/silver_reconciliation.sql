WITH records AS (SELECT *, count(*) AS copies FROM $parsed_records GROUP BY ALL)
SELECT run_id,
       sum(copies)::BIGINT AS bronze_rows,
       (sum(copies) - count(*))::BIGINT AS repeated_rows,
       count(reason) AS rejected_records,
       count(*) - count(reason) - count(DISTINCT event_id) FILTER (reason IS NULL) AS superseded_records,
       count(DISTINCT event_id) FILTER (reason IS NULL) AS silver_rows
FROM records
GROUP BY run_id
