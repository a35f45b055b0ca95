-- Sign-ups not yet ticked as copied to the member register.
SELECT * FROM memberships WHERE NOT coalesce(membre_ajoute, false)
