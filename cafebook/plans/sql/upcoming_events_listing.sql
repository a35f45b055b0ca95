-- English upcoming cards per site at 2026-03-15T10:00Z (Paris day), ranked by date then input order.
WITH c AS (SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(make_date(CASE WHEN CAST(substr(date, 1, 4) AS INT) <= 99 THEN CAST(substr(date, 1, 4) AS INT) + 1900 ELSE CAST(substr(date, 1, 4) AS INT) END, 1, 1) + to_months(CAST(substr(date, 6, 2) AS INT) - 1) + to_days(CAST(substr(date, 9, 2) AS INT) - 1) AS DATE) END AS event_date FROM calendar),
u AS (SELECT * FROM c WHERE event_date >= CAST(timezone('Europe/Paris', TIMESTAMPTZ '2026-03-15 10:00:00+00') AS DATE))
SELECT site_id, row_number() OVER (PARTITION BY site_id ORDER BY event_date, src_file, src_pos) AS rank,
       src_file, src_pos, id, event_date, CASE WHEN event_date IS NULL THEN '' ELSE CAST(day(event_date) AS VARCHAR) || ' ' || ['January','February','March','April','May','June','July','August','September','October','November','December'][month(event_date)] || ' ' || CAST(year(event_date) AS VARCHAR) END AS long_date,
       CASE WHEN titre_en IS NOT NULL AND regexp_replace(titre_en, '^[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g') <> '' THEN titre_en ELSE coalesce(titre, '') END AS title,
       CASE WHEN heureDebut <> '' AND heureFin <> '' THEN heureDebut || ' – ' || heureFin
            WHEN heureDebut <> '' THEN 'from ' || heureDebut ELSE '' END AS hours,
       CASE WHEN lieu_en IS NOT NULL AND regexp_replace(lieu_en, '^[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g') <> '' THEN lieu_en ELSE coalesce(lieu, '') END AS place
FROM u
