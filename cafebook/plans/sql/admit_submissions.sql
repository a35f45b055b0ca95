-- Quota decisions per distinct attempt, replayed per client in (ts, attempt_id) order,
-- carrying the accepted timestamps still inside the 24-hour window.
WITH RECURSIVE d AS (SELECT DISTINCT * FROM idea_attempts),
k AS (SELECT attempt_id, client_id, ts, epoch_us(ts) AS us,
             CASE WHEN NOT (website IS NULL OR regexp_replace(website, '^[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g') = '') THEN 0
                  WHEN (pseudo IS NULL OR regexp_replace(pseudo, '^[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g') = '') OR (idee IS NULL OR regexp_replace(idee, '^[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g') = '') OR (contact IS NULL OR regexp_replace(contact, '^[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g') = '') THEN 1
                  WHEN NOT insert_ok THEN 2 ELSE 3 END AS kind,
             row_number() OVER (PARTITION BY client_id ORDER BY ts, attempt_id) AS rn
      FROM d),
r AS (SELECT attempt_id, client_id, ts, rn,
             0 AS window_count,
             CASE kind WHEN 0 THEN 'spam' WHEN 1 THEN 'invalid' WHEN 2 THEN 'failed' ELSE 'accepted' END AS status,
             CASE WHEN kind = 3 THEN [us] ELSE CAST([] AS BIGINT[]) END AS h
      FROM k WHERE rn = 1
      UNION ALL
      SELECT k.attempt_id, k.client_id, k.ts, k.rn,
             len(list_filter(r.h, lambda a: k.us - a < 86400000000)),
             CASE WHEN k.kind = 0 THEN 'spam'
                  WHEN len(list_filter(r.h, lambda a: k.us - a < 86400000000)) >= 5 THEN 'limited'
                  WHEN k.kind = 1 THEN 'invalid'
                  WHEN k.kind = 2 THEN 'failed'
                  ELSE 'accepted' END,
             CASE WHEN k.kind = 3 AND len(list_filter(r.h, lambda a: k.us - a < 86400000000)) < 5 THEN list_append(list_filter(r.h, lambda a: k.us - a < 86400000000), k.us) ELSE list_filter(r.h, lambda a: k.us - a < 86400000000) END
      FROM r JOIN k ON k.client_id = r.client_id AND k.rn = r.rn + 1)
SELECT attempt_id, client_id, ts, status, CAST(window_count AS INT) AS window_count FROM r
