-- uses: drain_landing_folder
SELECT * FROM drain_landing_folder
UNION ALL
SELECT file_name, dataset, if(records > bad_records, 'sound', 'empty'),
    records - bad_records, if(records > bad_records, 0, NULL), 2
FROM drain_landing_folder
WHERE status = 'bad_record'
