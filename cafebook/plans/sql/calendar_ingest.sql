-- Typed calendar table: every row whose date text reads as an event date.
SELECT src_file, src_pos, site_id, id, date, event_date, titre, titre_en, heureDebut, heureFin, lieu, lieu_en, description, description_en, confirmationMail, photos, photo_alt, liens, heure_debut, heure_fin, jour_semaine, public, categorie FROM (SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(make_date(CASE WHEN CAST(substr(date, 1, 4) AS INT) <= 99 THEN CAST(substr(date, 1, 4) AS INT) + 1900 ELSE CAST(substr(date, 1, 4) AS INT) END, 1, 1) + to_months(CAST(substr(date, 6, 2) AS INT) - 1) + to_days(CAST(substr(date, 9, 2) AS INT) - 1) AS DATE) END AS event_date FROM calendar) WHERE event_date IS NOT NULL
