-- Each contact row with its dict text.
WITH strings AS (
    SELECT text, if(contains(text, '''') AND NOT contains(text, '"'), '"', '''') AS mark
    FROM (SELECT email FROM contact UNION SELECT name FROM contact) t(text)
), literals AS (
    SELECT text, mark || coalesce(array_to_string(list_transform(
        regexp_extract_all(text, '(?s).'),
        lambda c: CASE
            WHEN c IN ('\', mark) THEN '\' || c
            WHEN c = chr(9) THEN '\t'
            WHEN c = chr(10) THEN '\n'
            WHEN c = chr(13) THEN '\r'
            WHEN regexp_full_match(c, '[ \pL\pM\pN\pP\pS]') THEN c
            WHEN unicode(c) < 256 THEN printf('\x%02x', unicode(c))
            WHEN unicode(c) < 65536 THEN printf('\u%04x', unicode(c))
            ELSE printf('\U%08x', unicode(c))
        END), ''), '') || mark AS literal
    FROM strings
)
SELECT contact.*,
       '{''client_id'': ' || coalesce(client_id::VARCHAR, 'None')
           || ', ''email'': ' || coalesce(e.literal, 'None')
           || ', ''name'': ' || coalesce(n.literal, 'None') || '}' AS message
FROM contact
LEFT JOIN literals e ON e.text = email
LEFT JOIN literals n ON n.text = name
