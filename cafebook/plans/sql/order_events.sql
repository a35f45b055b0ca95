-- Per site and bucket: upcoming by ascending date, past by descending date, ties in input order.
WITH c AS (SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(make_date(CASE WHEN CAST(substr(date, 1, 4) AS INT) <= 99 THEN CAST(substr(date, 1, 4) AS INT) + 1900 ELSE CAST(substr(date, 1, 4) AS INT) END, 1, 1) + to_months(CAST(substr(date, 6, 2) AS INT) - 1) + to_days(CAST(substr(date, 9, 2) AS INT) - 1) AS DATE) END AS event_date FROM calendar),
s AS (SELECT *, CASE WHEN event_date >= CAST(timezone('Europe/Paris', TIMESTAMPTZ '2026-05-29 22:30:00+00') AS DATE) THEN 'upcoming' ELSE 'past' END AS bucket,
             abs(event_date - CAST(timezone('Europe/Paris', TIMESTAMPTZ '2026-05-29 22:30:00+00') AS DATE)) AS dist
      FROM c WHERE event_date IS NOT NULL)
SELECT site_id, bucket,
       row_number() OVER (PARTITION BY site_id, bucket ORDER BY dist, src_file, src_pos) AS rank,
       src_file, src_pos, id, event_date
FROM s
