-- uses: landing_file_audit
SELECT *, 1 AS drain_no FROM landing_file_audit WHERE dataset IS NOT NULL
