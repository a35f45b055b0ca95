-- Pages with the twelve known entities decoded one level deep, '&amp;' last.
SELECT page_id,
  replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(html,
    '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&apos;', ''''), '&nbsp;', ' '),
    '&laquo;', '«'), '&raquo;', '»'), '&hellip;', '…'), '&mdash;', '—'), '&ndash;', '–'), '&amp;', '&') AS text
FROM pages
