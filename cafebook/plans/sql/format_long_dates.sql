-- Long French and English dates of the typed event date; '' when unreadable.
WITH c AS (SELECT src_file, src_pos, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(make_date(CASE WHEN CAST(substr(date, 1, 4) AS INT) <= 99 THEN CAST(substr(date, 1, 4) AS INT) + 1900 ELSE CAST(substr(date, 1, 4) AS INT) END, 1, 1) + to_months(CAST(substr(date, 6, 2) AS INT) - 1) + to_days(CAST(substr(date, 9, 2) AS INT) - 1) AS DATE) END AS event_date FROM calendar)
SELECT src_file, src_pos, event_date,
  CASE WHEN event_date IS NULL THEN '' ELSE
    CAST(day(event_date) AS VARCHAR) || ' ' ||
    ['janvier','février','mars','avril','mai','juin','juillet','août','septembre','octobre','novembre','décembre'][month(event_date)]
    || ' ' || CAST(year(event_date) AS VARCHAR) END AS date_fr,
  CASE WHEN event_date IS NULL THEN '' ELSE
    CAST(day(event_date) AS VARCHAR) || ' ' ||
    ['January','February','March','April','May','June','July','August','September','October','November','December'][month(event_date)]
    || ' ' || CAST(year(event_date) AS VARCHAR) END AS date_en
FROM c
