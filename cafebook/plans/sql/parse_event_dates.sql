-- Typed event date of every calendar row: strict YYYY-MM-DD text, years 0-99
-- read as 1900-1999, month and day overflow rolling forward.
SELECT src_file, src_pos, date,
       CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(make_date(CASE WHEN CAST(substr(date, 1, 4) AS INT) <= 99 THEN CAST(substr(date, 1, 4) AS INT) + 1900 ELSE CAST(substr(date, 1, 4) AS INT) END, 1, 1) + to_months(CAST(substr(date, 6, 2) AS INT) - 1) + to_days(CAST(substr(date, 9, 2) AS INT) - 1) AS DATE) END AS event_date
FROM calendar
