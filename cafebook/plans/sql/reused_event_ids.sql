-- Ids used by two or more rows of a site, whether all copies agree, and their date texts.
SELECT site_id, id, count(*) AS copies,
       count(DISTINCT (titre, titre_en, date, heureDebut, heureFin, lieu, lieu_en, description, description_en,
                       confirmationMail, photos, photo_alt, liens, heure_debut, heure_fin, jour_semaine, public,
                       categorie)) = 1 AS identical,
       list_sort(list_distinct(list(date) FILTER (WHERE date IS NOT NULL))) AS dates
FROM calendar WHERE id IS NOT NULL GROUP BY site_id, id HAVING count(*) > 1
