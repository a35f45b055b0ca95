-- Per visit: resolved language, final stored language, final access level, storage-log size.
WITH v AS (SELECT *, CASE WHEN strpos(url, '?') > 0
                           THEN string_split(regexp_extract(url, '\?([^#]*)', 1), '&') END AS pairs
           FROM visits),
h AS (SELECT *, list_filter(pairs, lambda x: TRY(url_decode(replace(split_part(x, '=', 1), '+', ' '))) = 'lang')
                AS hits FROM v),
q AS (SELECT *, CASE WHEN hits IS NULL OR len(hits) = 0 THEN NULL
                     WHEN strpos(hits[1], '=') > 0
                     THEN TRY(url_decode(replace(substr(hits[1], strpos(hits[1], '=') + 1), '+', ' ')))
                     ELSE '' END AS p FROM h),
b AS (SELECT *, list_filter(list_transform(
                  CASE WHEN languages IS NOT NULL AND len(languages) > 0 THEN languages
                       ELSE [coalesce(language, '')] END,
                  lambda x: split_part(lower(x), '-', 1)), lambda x: x IN ('fr', 'en'))[1] AS browser
      FROM q),
r AS (SELECT *,
        CASE WHEN p IN ('fr', 'en') THEN p
             WHEN coalesce(p, '') <> 'auto' AND stored_lang IN ('fr', 'en') THEN stored_lang
             WHEN browser IS NOT NULL THEN browser ELSE 'fr' END AS locale,
        CASE WHEN p IN ('fr', 'en') THEN 'url'
             WHEN coalesce(p, '') <> 'auto' AND stored_lang IN ('fr', 'en') THEN 'stored'
             WHEN browser IS NOT NULL THEN 'browser' ELSE 'default' END AS source
      FROM b),
s AS (SELECT DISTINCT owner_id, seq, action, key, value FROM state_changes),
lw AS (SELECT owner_id, key, max(seq) AS wseq FROM s WHERE action IN ('set', 'clear') GROUP BY ALL),
fin AS (SELECT lw.owner_id, lw.key, CASE WHEN p.action = 'set' THEN p.value END AS t
        FROM lw JOIN s p ON p.owner_id = lw.owner_id AND p.key = lw.key AND p.seq = lw.wseq),
ch AS (SELECT owner_id, count(*) AS changes FROM (SELECT DISTINCT owner_id, seq FROM state_changes) GROUP BY ALL)
SELECT r.session_id, r.locale, lang.t AS stored_final,
       (SELECT TRY_CAST(regexp_extract(CASE WHEN t IS NULL OR t = '' THEN '0' ELSE t END, '^[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]*([+-]?[0-9]+)', 1) AS INT) FROM (SELECT lvl.t AS t)) AS level_final,
       coalesce(ch.changes, 0) AS changes
FROM r
LEFT JOIN fin lang ON lang.owner_id = r.session_id AND lang.key = 'site-lang'
LEFT JOIN fin lvl ON lvl.owner_id = r.session_id AND lvl.key = 'auth_level'
LEFT JOIN ch ON ch.owner_id = r.session_id
