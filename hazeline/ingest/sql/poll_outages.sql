WITH polls AS (
    SELECT *, lead(polled_at) OVER w AS next_at, count(*) FILTER (http_status < 400) OVER w AS answered_so_far
    FROM (SELECT DISTINCT * FROM api_responses)
    WINDOW w AS (PARTITION BY city_id ORDER BY polled_at, poll_id))
SELECT first(poll_id ORDER BY polled_at, poll_id) AS first_poll_id, city_id,
       min(polled_at) AS started, max(polled_at) AS ended, count(*) AS polls,
       count(*) FILTER (http_status IS NULL) AS timeouts, count(*) FILTER (http_status = 429) AS rate_limited,
       last(next_at ORDER BY polled_at, poll_id) AS recovered_at
FROM polls
WHERE http_status IS NULL OR http_status >= 400
GROUP BY city_id, answered_so_far
HAVING count(*) >= 3
