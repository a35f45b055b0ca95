-- Sign-ups and distinct trimmed, lower-cased emails per Paris calendar month.
SELECT CAST(date_trunc('month', CAST(timezone('Europe/Paris', created_at) AS DATE)) AS DATE) AS month,
       count(*) AS signups, count(DISTINCT lower(regexp_replace(email, '^[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g'))) AS distinct_emails
FROM memberships WHERE created_at IS NOT NULL GROUP BY 1
