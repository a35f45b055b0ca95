-- Daily funnel of the sign-up form in Paris days.
WITH a AS (SELECT *, NOT (website IS NULL OR regexp_replace(website, '^[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g') = '') AS trap, list_filter([
    CASE WHEN prenom IS NULL OR regexp_replace(prenom, '^[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g') = '' THEN 'prenom' END,
    CASE WHEN nom IS NULL OR regexp_replace(nom, '^[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g') = '' THEN 'nom' END,
    CASE WHEN NOT coalesce(regexp_matches(regexp_replace(email, '^[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g'), '^[^\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}@]+@[^\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}@]+\.[^\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}@]+$'), false) THEN 'email' END,
    CASE WHEN NOT coalesce(rgpd, false) THEN 'rgpd' END], lambda x: x IS NOT NULL) AS errors FROM membership_attempts)
SELECT CAST(timezone('Europe/Paris', ts) AS DATE) AS day, count(*) AS attempts,
       count(*) FILTER (WHERE trap) AS trapped,
       count(*) FILTER (WHERE NOT trap AND len(errors) > 0) AS rejected,
       count(*) FILTER (WHERE NOT trap AND len(errors) = 0) AS accepted,
       count(*) FILTER (WHERE NOT trap AND list_contains(errors, 'rgpd')) AS missing_consent
FROM a GROUP BY 1
