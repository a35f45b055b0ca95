-- French card per calendar row: long date, title, hours, place, description, first safe photo, alt.
WITH c AS (SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(make_date(CASE WHEN CAST(substr(date, 1, 4) AS INT) <= 99 THEN CAST(substr(date, 1, 4) AS INT) + 1900 ELSE CAST(substr(date, 1, 4) AS INT) END, 1, 1) + to_months(CAST(substr(date, 6, 2) AS INT) - 1) + to_days(CAST(substr(date, 9, 2) AS INT) - 1) AS DATE) END AS event_date FROM calendar),
msg AS (SELECT max(fr) FILTER (WHERE key = 'event.from') AS from_word,
               max(fr) FILTER (WHERE key = 'event.alt.prefix') AS prefix FROM messages)
SELECT src_file, src_pos, CASE WHEN event_date IS NULL THEN '' ELSE CAST(day(event_date) AS VARCHAR) || ' ' || ['janvier','février','mars','avril','mai','juin','juillet','août','septembre','octobre','novembre','décembre'][month(event_date)] || ' ' || CAST(year(event_date) AS VARCHAR) END AS long_date, coalesce(titre, '') AS title,
       CASE WHEN heureDebut <> '' AND heureFin <> '' THEN heureDebut || ' – ' || heureFin
            WHEN heureDebut <> '' THEN coalesce(msg.from_word, '') || ' ' || heureDebut ELSE '' END AS hours,
       coalesce(lieu, '') AS place, coalesce(description, '') AS description,
       CASE WHEN coalesce(regexp_matches(photos[1], '^(https?://|[^:]+\.html(\?|#|$)|assets/images/[^/]+\.(jpe?g|png|gif|webp|svg)$)', 'i'), false) THEN photos[1] END AS photo,
       CASE WHEN photo_alt IS NOT NULL AND photo_alt <> '' THEN photo_alt
            WHEN coalesce(titre, '') <> '' THEN coalesce(msg.prefix, '') || ' : ' || titre
            ELSE coalesce(msg.prefix, '') END AS alt
FROM c, msg
