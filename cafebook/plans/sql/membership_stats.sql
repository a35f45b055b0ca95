-- Sign-ups in the Paris month and year of 2026-05-14T12:00Z.
SELECT
  count(*) FILTER (WHERE created_at <= TIMESTAMPTZ '2026-05-14 12:00:00+00'
    AND date_trunc('month', CAST(timezone('Europe/Paris', created_at) AS DATE)) = DATE '2026-05-01') AS total_mois,
  count(*) FILTER (WHERE created_at <= TIMESTAMPTZ '2026-05-14 12:00:00+00'
    AND year(timezone('Europe/Paris', created_at)) = 2026) AS total_annee
FROM memberships
