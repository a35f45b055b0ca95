-- Salted double SHA-256 of each member email, used exactly as stored.
SELECT id, sha256(sha256(email || 'pepper')) AS email_digest FROM memberships
