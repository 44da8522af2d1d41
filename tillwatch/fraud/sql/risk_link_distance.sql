WITH RECURSIVE links AS $account_links,
reached(user_id, hops, nearest_source) USING KEY (user_id) AS (
    SELECT DISTINCT user_id, 0, user_id FROM $flagged_purchases WHERE alerts >= 2
    UNION ALL
    SELECT neighbour, min(hops) + 1, min(nearest_source)
    FROM reached JOIN links USING (user_id)
    WHERE neighbour NOT IN (SELECT user_id FROM recurring.reached)
    GROUP BY neighbour
)
SELECT * FROM reached
