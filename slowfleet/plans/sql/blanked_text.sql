array_to_string(list_transform(
    regexp_extract_all(
        sql_text, '(?s)`[^`]*`|/\*.*?\*/|(?:-- |#)[^\n]*|''(?:[^''\\]|\\.|'''')*''|"(?:[^"\\]|\\.|"")*"|[^`/#''"-]+|.'),
    lambda token: CASE
        WHEN regexp_matches(token, '^(/\*|-- |#)') THEN ' '
        WHEN length(token) > 1 AND token[1] IN ('''', '"') THEN '?'
        ELSE token END), '')
