-- uses: export_config_reports
SELECT collection_id, '' AS subfolder, report || '.csv' AS file_name, count(*) AS record_count
FROM export_config_reports
GROUP BY ALL
