-- Number of public ideas with its French label.
SELECT n, CASE WHEN n = 0 THEN '' WHEN n = 1 THEN '1 idée' ELSE CAST(n AS VARCHAR) || ' idées' END AS label
FROM (SELECT count(*) FILTER (WHERE visible) AS n FROM ideas)
