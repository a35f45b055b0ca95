-- Per site and ISO weekday of readable event dates: events, distinct dates,
-- events with a start time, evening events (start at 18:00 or later).
WITH c AS (SELECT site_id, heureDebut, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(make_date(CASE WHEN CAST(substr(date, 1, 4) AS INT) <= 99 THEN CAST(substr(date, 1, 4) AS INT) + 1900 ELSE CAST(substr(date, 1, 4) AS INT) END, 1, 1) + to_months(CAST(substr(date, 6, 2) AS INT) - 1) + to_days(CAST(substr(date, 9, 2) AS INT) - 1) AS DATE) END AS event_date FROM calendar)
SELECT site_id, CAST(isodow(event_date) AS INT) AS weekday, count(*) AS events,
       count(DISTINCT event_date) AS dates,
       count(*) FILTER (WHERE regexp_matches(heureDebut, '^[0-9]{2}:[0-9]{2}')) AS with_start,
       count(*) FILTER (WHERE regexp_matches(heureDebut, '^[0-9]{2}:[0-9]{2}')
                        AND substr(heureDebut, 1, 5) >= '18:00') AS evening
FROM c WHERE event_date IS NOT NULL GROUP BY ALL
