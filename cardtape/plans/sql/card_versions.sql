-- Each card's type, stripped and in lower case; null if it is blank.
SELECT
    p_oid,
    nullif(lower(regexp_replace(card_type, '^[\s\v\pZ\x85]+|[\s\v\pZ\x85]+$', '', 'g')), '')
        AS version
FROM card_types
