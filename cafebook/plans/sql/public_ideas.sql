-- Visible ideas newest first, null dates first, ties by id.
SELECT row_number() OVER (ORDER BY created_at DESC NULLS FIRST, id) AS rank, id, pseudo, idee, created_at
FROM ideas WHERE visible
