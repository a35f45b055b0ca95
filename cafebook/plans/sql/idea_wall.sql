-- Rendered public wall: feed rank, escaped author and text ('null' for null), French long date.
SELECT row_number() OVER (ORDER BY created_at DESC NULLS FIRST, id) AS rank, id,
       replace(replace(replace(replace(coalesce(pseudo, 'null'), '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), chr(160), '&nbsp;') AS pseudo_html, replace(replace(replace(replace(coalesce(idee, 'null'), '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), chr(160), '&nbsp;') AS idee_html,
       CASE WHEN CAST(timezone('Europe/Paris', coalesce(created_at, TIMESTAMPTZ '1970-01-01 00:00:00+00')) AS DATE) IS NULL THEN '' ELSE CAST(day(CAST(timezone('Europe/Paris', coalesce(created_at, TIMESTAMPTZ '1970-01-01 00:00:00+00')) AS DATE)) AS VARCHAR) || ' ' || ['janvier','février','mars','avril','mai','juin','juillet','août','septembre','octobre','novembre','décembre'][month(CAST(timezone('Europe/Paris', coalesce(created_at, TIMESTAMPTZ '1970-01-01 00:00:00+00')) AS DATE))] || ' ' || CAST(year(CAST(timezone('Europe/Paris', coalesce(created_at, TIMESTAMPTZ '1970-01-01 00:00:00+00')) AS DATE)) AS VARCHAR) END AS date_fr
FROM ideas WHERE visible
