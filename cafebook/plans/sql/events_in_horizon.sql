-- Events from the Paris day of 2026-05-29T22:30Z to 21 days later, inclusive.
WITH c AS (SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(make_date(CASE WHEN CAST(substr(date, 1, 4) AS INT) <= 99 THEN CAST(substr(date, 1, 4) AS INT) + 1900 ELSE CAST(substr(date, 1, 4) AS INT) END, 1, 1) + to_months(CAST(substr(date, 6, 2) AS INT) - 1) + to_days(CAST(substr(date, 9, 2) AS INT) - 1) AS DATE) END AS event_date FROM calendar)
SELECT src_file, src_pos, site_id, id, event_date,
       CAST(event_date - CAST(timezone('Europe/Paris', TIMESTAMPTZ '2026-05-29 22:30:00+00') AS DATE) AS INT) AS days_until
FROM c WHERE event_date BETWEEN CAST(timezone('Europe/Paris', TIMESTAMPTZ '2026-05-29 22:30:00+00') AS DATE) AND CAST(timezone('Europe/Paris', TIMESTAMPTZ '2026-05-29 22:30:00+00') AS DATE) + 21
