-- uses: general_info, stats_config, optimizer_switch
SELECT collection_id, report, position, '"' || name || '","' || replace(coalesce(value, 'NULL'), '"', '""') || '"'
    AS csv_line
FROM (
    SELECT *, 'general_info' AS report FROM general_info
    UNION ALL SELECT *, 'stats_conf' FROM stats_config
    UNION ALL SELECT *, 'optimizer_switch' FROM optimizer_switch
)
