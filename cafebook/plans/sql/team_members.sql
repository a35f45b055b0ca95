-- Team code to people: head count and names by code point.
WITH e AS (SELECT nom, unnest(list_distinct(list_filter(poles, lambda x: x IS NOT NULL))) AS team FROM roster
           WHERE poles IS NOT NULL)
SELECT team, count(*) AS head_count, list_sort(list(nom)) AS names FROM e GROUP BY team
