-- Sign-up fields longer than the form's caps, in UTF-16 code units of the trimmed value.
WITH u AS (SELECT attempt_id, 'prenom' AS field, regexp_replace(prenom, '^[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g') AS v, 50 AS cap FROM membership_attempts
      UNION ALL SELECT attempt_id, 'nom' AS field, regexp_replace(nom, '^[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g') AS v, 50 AS cap FROM membership_attempts
      UNION ALL SELECT attempt_id, 'email' AS field, regexp_replace(email, '^[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g') AS v, 100 AS cap FROM membership_attempts
      UNION ALL SELECT attempt_id, 'telephone' AS field, regexp_replace(telephone, '^[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g') AS v, 20 AS cap FROM membership_attempts
      UNION ALL SELECT attempt_id, 'adresse' AS field, regexp_replace(adresse, '^[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g') AS v, 150 AS cap FROM membership_attempts)
SELECT attempt_id, field, CAST((length(v) + length(regexp_replace(v, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) AS INT) AS length, cap
FROM u WHERE v IS NOT NULL AND (length(v) + length(regexp_replace(v, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > cap
