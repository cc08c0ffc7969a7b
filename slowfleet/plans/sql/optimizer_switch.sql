-- uses: profiled_servers
SELECT collection_id, 1 AS position, 'optimizer_switch' AS name, settings['optimizer_switch'] AS value
FROM profiled_servers WHERE supported
