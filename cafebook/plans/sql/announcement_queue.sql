-- Each session's remaining candidates numbered by date then input order, with labels.
WITH c AS (SELECT src_file, src_pos, site_id, id, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(make_date(CASE WHEN CAST(substr(date, 1, 4) AS INT) <= 99 THEN CAST(substr(date, 1, 4) AS INT) + 1900 ELSE CAST(substr(date, 1, 4) AS INT) END, 1, 1) + to_months(CAST(substr(date, 6, 2) AS INT) - 1) + to_days(CAST(substr(date, 9, 2) AS INT) - 1) AS DATE) END AS event_date FROM calendar),
v AS (SELECT session_id, site_id, dismissed,
             CAST(timezone('Europe/Paris', started_at) AS DATE) AS today FROM visits),
x AS (SELECT v.session_id, c.src_file, c.src_pos, c.site_id, c.id, c.event_date,
             CAST(c.event_date - v.today AS INT) AS days_until,
             len(list_filter(coalesce(v.dismissed, []), lambda d: d IS NOT DISTINCT FROM c.id)) > 0 AS dismissed_it
      FROM v JOIN c ON c.site_id = v.site_id AND c.event_date BETWEEN v.today AND v.today + 21),
q AS (SELECT *, CAST(row_number() OVER (PARTITION BY session_id ORDER BY event_date, src_file, src_pos) AS INT) AS position,
             CAST(count(*) OVER (PARTITION BY session_id) AS INT) AS total
      FROM x WHERE NOT dismissed_it)
SELECT session_id, position, total, src_file, src_pos, id, event_date,
       position > 1 AS has_prev, position < total AS has_next,
       CASE WHEN total > 1 THEN CAST(position AS VARCHAR) || ' / ' || CAST(total AS VARCHAR) END AS label
FROM q
