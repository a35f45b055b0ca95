-- Attempts that arrived after a later-stamped attempt of the same client.
WITH d AS (SELECT DISTINCT attempt_id, client_id, ts, received_at FROM idea_attempts),
p AS (SELECT *, max(ts) OVER (PARTITION BY client_id ORDER BY received_at, attempt_id
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev FROM d)
SELECT attempt_id, client_id, ts, received_at,
       CAST(floor((epoch_us(received_at) - epoch_us(ts)) / 1000000.0) AS BIGINT) AS delay,
       CAST(floor((epoch_us(prev) - epoch_us(ts)) / 1000000.0) AS BIGINT) AS behind
FROM p WHERE prev > ts
