-- Sessions per site, Paris month, resolved language and where it came from.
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
      FROM b)
SELECT site_id, CAST(date_trunc('month', CAST(timezone('Europe/Paris', started_at) AS DATE)) AS DATE) AS month,
       locale, source, count(*) AS sessions
FROM r GROUP BY ALL
