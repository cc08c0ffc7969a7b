-- uses: scan_slow_log
SELECT *, upper(md5(fingerprint)) AS query_id
FROM (
    SELECT *, ${fingerprint_of_blanked_text} AS fingerprint
    FROM (SELECT *, ${blanked_text} AS blanked_text FROM scan_slow_log WHERE valid)
)
