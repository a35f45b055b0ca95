-- Every message key for every session, in the session's language with French and key fallbacks.
SELECT v.session_id, m.key, CASE WHEN v.stored_lang = 'en' THEN 'en' ELSE 'fr' END AS locale,
       CASE WHEN v.stored_lang = 'en' AND m.en IS NOT NULL AND m.en <> '' THEN m.en
            WHEN m.fr IS NOT NULL AND m.fr <> '' THEN m.fr ELSE m.key END AS text
FROM visits v CROSS JOIN messages m
