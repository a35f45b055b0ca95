-- Past events before the UTC date of 2026-03-15T00:30Z as French archive cards, newest first per site.
WITH c AS (SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                          THEN try_strptime(date, '%Y-%m-%d') END AS d FROM calendar),
p AS (SELECT *, CAST(d AS DATE) AS dd FROM c WHERE CAST(d AS DATE) < DATE '2026-03-15')
SELECT site_id, row_number() OVER (PARTITION BY site_id ORDER BY dd DESC, src_file, src_pos) AS rank,
       src_file, src_pos, CAST(day(dd) AS INT) AS day,
       ['Jan','Fév','Mar','Avr','Mai','Juin','Juil','Août','Sep','Oct','Nov','Déc'][month(dd)] AS month_short,
       coalesce(categorie, '') AS category, coalesce(titre, '') AS title,
       concat_ws(' · ', nullif(jour_semaine, ''), nullif(CASE WHEN heure_debut IS NOT NULL AND heure_debut <> '' THEN substr(heure_debut, 1, 5) || CASE WHEN heure_fin IS NOT NULL AND heure_fin <> '' THEN ' – ' || substr(heure_fin, 1, 5) ELSE '' END ELSE '' END, ''), nullif(public, '')) AS meta,
       coalesce(description, '') AS description, 'past' AS css_class
FROM p
