-- uses: type_states
SELECT * EXCLUDE (file_name, record_no)
FROM type_states
QUALIFY row_number() OVER (PARTITION BY p_oid ORDER BY file_name DESC, record_no DESC) = 1
