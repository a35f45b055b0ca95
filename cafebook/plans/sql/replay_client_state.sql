-- Stored value of the key after each distinct storage-log row: last set wins, clear gives null.
WITH r AS (SELECT DISTINCT owner_id, seq, action, key, value FROM state_changes),
w AS (SELECT *, CASE WHEN action IN ('set', 'clear') THEN seq END AS wseq FROM r),
l AS (SELECT *, max(wseq) OVER (PARTITION BY owner_id, key ORDER BY seq
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS last_w FROM w)
SELECT l.owner_id, l.seq, l.key, l.action,
       CASE WHEN p.action = 'set' THEN p.value END AS current
FROM l LEFT JOIN r p ON p.owner_id = l.owner_id AND p.key = l.key AND p.seq = l.last_w
