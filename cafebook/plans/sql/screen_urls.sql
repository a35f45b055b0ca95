-- Every photo URL with its media and link allowlist verdicts (case-insensitive).
WITH e AS (SELECT src_file, src_pos, unnest(generate_series(0, len(photos) - 1)) AS idx, photos
           FROM calendar WHERE photos IS NOT NULL AND len(photos) > 0)
SELECT src_file, src_pos, CAST(idx AS INT) AS idx, photos[idx + 1] AS url,
       coalesce(regexp_matches(photos[idx + 1], '^(https?://|[^:]+\.html(\?|#|$)|assets/images/[^/]+\.(jpe?g|png|gif|webp|svg)$)', 'i'), false) AS media,
       coalesce(regexp_matches(photos[idx + 1], '^((https?:|mailto:|tel:|#|/)|[^:?#]+\.html(\?|#|$)|[^:?#]+(\?|#))', 'i'), false) AS link
FROM e
