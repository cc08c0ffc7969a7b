trim(regexp_replace(trim(
    regexp_replace(
        regexp_replace(
            regexp_replace(lower(blanked_text), '\b(0x[0-9a-f]+|[0-9]+(\.[0-9]+)?(e[+-]?[0-9]+)?)\b', '?', 'g'),
            '[[:space:]]+', ' ', 'g'),
        '\b(in|values) *\( *\?( *, *\?)* *\)( *, *\( *\?( *, *\?)* *\))*', '\1 (?+)', 'g'),
    ' '), ';$', ''), ' ')
