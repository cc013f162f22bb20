-- uses: type_states
SELECT
    file_name, record_no, p_oid,
    if(row_number() OVER replay = 1, 'insert', 'update') AS change_kind,
    lag(card_type) OVER replay AS old_type,
    card_type AS new_type
FROM type_states
WINDOW replay AS (PARTITION BY p_oid ORDER BY file_name, record_no)
QUALIFY record_no > 0 AND (change_kind = 'insert' OR old_type IS DISTINCT FROM new_type)
