-- English title under the three fallback policies, locale 'en'.
SELECT src_file, src_pos,
  CASE WHEN titre_en IS NOT NULL AND regexp_replace(titre_en, '^[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g') <> '' THEN titre_en ELSE coalesce(titre, '') END AS t_non_blank,
  CASE WHEN titre_en IS NOT NULL AND titre_en <> '' THEN titre_en ELSE coalesce(titre, '') END AS t_non_empty,
  CASE WHEN titre_en IS NOT NULL THEN titre_en ELSE titre END AS t_defined
FROM calendar
