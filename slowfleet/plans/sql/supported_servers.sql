-- uses: profiled_servers
SELECT collection_id, server_name, version, major_version, is_mariadb FROM profiled_servers WHERE supported
