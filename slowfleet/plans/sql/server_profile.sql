-- uses: profiled_servers
SELECT collection_id, version, major_version, is_mariadb, supported, counter_source FROM profiled_servers
