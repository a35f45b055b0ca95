-- Escaped idea fields of each distinct attempt.
SELECT DISTINCT attempt_id, replace(replace(replace(replace(pseudo, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), chr(160), '&nbsp;') AS pseudo_html, replace(replace(replace(replace(idee, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), chr(160), '&nbsp;') AS idee_html, replace(replace(replace(replace(contact, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), chr(160), '&nbsp;') AS contact_html
FROM idea_attempts
