-- Per site: rows, unreadable dates, missing ids, titles and English, reused ids, unsafe first photos.
WITH c AS (SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(make_date(CASE WHEN CAST(substr(date, 1, 4) AS INT) <= 99 THEN CAST(substr(date, 1, 4) AS INT) + 1900 ELSE CAST(substr(date, 1, 4) AS INT) END, 1, 1) + to_months(CAST(substr(date, 6, 2) AS INT) - 1) + to_days(CAST(substr(date, 9, 2) AS INT) - 1) AS DATE) END AS event_date FROM calendar),
reused AS (SELECT site_id, count(*) AS reused_ids FROM (
             SELECT site_id, id FROM calendar WHERE id IS NOT NULL GROUP BY site_id, id HAVING count(*) > 1)
           GROUP BY site_id)
SELECT c.site_id, count(*) AS rows,
  count(*) FILTER (WHERE event_date IS NULL) AS bad_date,
  count(*) FILTER (WHERE id IS NULL OR id = '') AS no_id,
  count(*) FILTER (WHERE titre IS NULL OR regexp_replace(titre, '^[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g') = '') AS no_title,
  count(*) FILTER (WHERE titre_en IS NULL OR regexp_replace(titre_en, '^[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g') = '') AS no_english,
  coalesce(max(r.reused_ids), 0) AS reused_ids,
  count(*) FILTER (WHERE photos IS NOT NULL AND len(photos) > 0
                   AND NOT coalesce(regexp_matches(photos[1], '^(https?://|[^:]+\.html(\?|#|$)|assets/images/[^/]+\.(jpe?g|png|gif|webp|svg)$)', 'i'), false)) AS unsafe_photo
FROM c LEFT JOIN reused r ON r.site_id = c.site_id
GROUP BY c.site_id
