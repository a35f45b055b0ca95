-- Access attempts whose session's final auth_level is at least the required level.
WITH r AS (SELECT DISTINCT owner_id, seq, action, key, value FROM state_changes WHERE key = 'auth_level'),
lw AS (SELECT owner_id, max(seq) AS wseq FROM r WHERE action IN ('set', 'clear') GROUP BY ALL),
fin AS (SELECT lw.owner_id, CASE WHEN p.action = 'set' THEN p.value END AS t
        FROM lw JOIN r p ON p.owner_id = lw.owner_id AND p.seq = lw.wseq),
a AS (SELECT a.attempt_id, a.session_id, a.required, fin.t
      FROM access_attempts a LEFT JOIN fin ON fin.owner_id = a.session_id),
b AS (SELECT attempt_id, session_id, required, TRY_CAST(regexp_extract(CASE WHEN t IS NULL OR t = '' THEN '0' ELSE t END, '^[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]*([+-]?[0-9]+)', 1) AS INT) AS held_level FROM a)
SELECT * FROM b WHERE held_level IS NOT NULL AND required IS NOT NULL AND held_level >= required
