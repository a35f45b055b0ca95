-- Per readable calendar row: sessions with it in horizon, dismissing it, queuing it, seeing it first.
WITH c AS (SELECT src_file, src_pos, site_id, id, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(make_date(CASE WHEN CAST(substr(date, 1, 4) AS INT) <= 99 THEN CAST(substr(date, 1, 4) AS INT) + 1900 ELSE CAST(substr(date, 1, 4) AS INT) END, 1, 1) + to_months(CAST(substr(date, 6, 2) AS INT) - 1) + to_days(CAST(substr(date, 9, 2) AS INT) - 1) AS DATE) END AS event_date FROM calendar),
v AS (SELECT session_id, site_id, dismissed,
             CAST(timezone('Europe/Paris', started_at) AS DATE) AS today FROM visits),
x AS (SELECT v.session_id, c.src_file, c.src_pos, c.site_id, c.id, c.event_date,
             CAST(c.event_date - v.today AS INT) AS days_until,
             len(list_filter(coalesce(v.dismissed, []), lambda d: d IS NOT DISTINCT FROM c.id)) > 0 AS dismissed_it
      FROM v JOIN c ON c.site_id = v.site_id AND c.event_date BETWEEN v.today AND v.today + 21),
q AS (SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY event_date, src_file, src_pos) AS position
      FROM x WHERE NOT dismissed_it),
cnt AS (SELECT src_file, src_pos, count(*) AS cand, count(*) FILTER (WHERE dismissed_it) AS dis FROM x GROUP BY ALL),
fst AS (SELECT src_file, src_pos, count(*) AS fs FROM q WHERE position = 1 GROUP BY ALL)
SELECT c.src_file, c.src_pos, c.site_id, c.id, c.event_date,
       coalesce(cnt.cand, 0) AS candidate_sessions, coalesce(cnt.dis, 0) AS dismissed_sessions,
       coalesce(cnt.cand, 0) - coalesce(cnt.dis, 0) AS queued_sessions, coalesce(fst.fs, 0) AS first_sessions
FROM c LEFT JOIN cnt USING (src_file, src_pos) LEFT JOIN fst USING (src_file, src_pos)
WHERE c.event_date IS NOT NULL
