-- Value of each (owner, key) at the end of the log, and its highest seq.
WITH r AS (SELECT DISTINCT owner_id, seq, action, key, value FROM state_changes),
lw AS (SELECT owner_id, key, max(seq) AS wseq FROM r WHERE action IN ('set', 'clear') GROUP BY ALL),
ls AS (SELECT owner_id, key, max(seq) AS last_seq FROM r GROUP BY ALL)
SELECT ls.owner_id, ls.key, CASE WHEN p.action = 'set' THEN p.value END AS current, ls.last_seq
FROM ls LEFT JOIN lw USING (owner_id, key)
LEFT JOIN r p ON p.owner_id = ls.owner_id AND p.key = ls.key AND p.seq = lw.wseq
