-- Per site and month: events held, sessions, sessions with a queue, sessions that dismissed.
WITH c AS (SELECT src_file, src_pos, site_id, id, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(make_date(CASE WHEN CAST(substr(date, 1, 4) AS INT) <= 99 THEN CAST(substr(date, 1, 4) AS INT) + 1900 ELSE CAST(substr(date, 1, 4) AS INT) END, 1, 1) + to_months(CAST(substr(date, 6, 2) AS INT) - 1) + to_days(CAST(substr(date, 9, 2) AS INT) - 1) AS DATE) END AS event_date FROM calendar),
v AS (SELECT session_id, site_id, dismissed, CAST(timezone('Europe/Paris', started_at) AS DATE) AS today FROM visits),
q AS (SELECT DISTINCT v.session_id FROM v JOIN c ON c.site_id = v.site_id
        AND c.event_date BETWEEN v.today AND v.today + 21
      WHERE NOT len(list_filter(coalesce(v.dismissed, []), lambda d: d IS NOT DISTINCT FROM c.id)) > 0),
e AS (SELECT site_id, CAST(date_trunc('month', event_date) AS DATE) AS month, count(*) AS events
      FROM c WHERE event_date IS NOT NULL GROUP BY ALL),
s AS (SELECT v.site_id, CAST(date_trunc('month', v.today) AS DATE) AS month, count(*) AS sessions,
             count(q.session_id) AS announced,
             count(*) FILTER (WHERE len(coalesce(v.dismissed, [])) > 0) AS dismissing
      FROM v LEFT JOIN q ON q.session_id = v.session_id GROUP BY ALL)
SELECT coalesce(e.site_id, s.site_id) AS site_id, coalesce(e.month, s.month) AS month,
       coalesce(e.events, 0) AS events, coalesce(s.sessions, 0) AS sessions,
       coalesce(s.announced, 0) AS announced, coalesce(s.dismissing, 0) AS dismissing
FROM e FULL JOIN s ON e.site_id = s.site_id AND e.month = s.month
