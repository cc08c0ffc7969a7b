CASE WHEN regexp_matches(literal, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN 'date' ELSE concat(
    regexp_extract(literal, '^[%_]'),
    CASE WHEN regexp_full_match(literal, '[0-9]+') THEN 'intfloat'
         WHEN regexp_full_match(literal, '[0-9.,]+') THEN 'float' ELSE 'alpha' END,
    if(regexp_matches(literal, '(?s).%.'), '-perc', ''),
    if(regexp_matches(literal, '(?s)._.'), '-unders', ''),
    regexp_extract(literal, '[%_]$')) END
