-- Daily audit of access-code attempts in UTC days.
WITH a AS (SELECT *, regexp_replace(code, '^[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g') AS code_t FROM access_attempts),
m AS (SELECT a.*, (a.code_t IS NULL OR a.code_t = '') AS blank,
             (SELECT max(c.level) FROM credentials c
               WHERE NOT (a.code_t IS NULL OR a.code_t = '') AND a.required IS NOT NULL
                 AND c.digest = sha256(sha256(a.code_t || 'grenadine-sel-2031')) AND c.level >= a.required) AS level
      FROM a)
SELECT CAST(timezone('UTC', ts) AS DATE) AS day, count(*) AS attempts, count(*) FILTER (WHERE blank) AS blank,
       count(*) FILTER (WHERE level = 1) AS granted_1, count(*) FILTER (WHERE level = 2) AS granted_2,
       count(*) FILTER (WHERE NOT blank AND level IS NULL) AS refused, count(DISTINCT session_id) AS sessions
FROM m GROUP BY 1
