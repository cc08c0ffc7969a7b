list_distinct(list_transform(
    list_transform(
        regexp_extract_all(
            blanked_text, '(?i)(?:\b(?:from|join|into)|^\W*update)[[:space:]]+((?:\w+|`[^`]+`)(?:\.(?:\w+|`[^`]+`))?)',
                1),
        lambda name: regexp_extract_all(name, '\w+|`[^`]+`')),
    lambda parts: {'db': if(len(parts) = 2, trim(parts[1], '`'), db), 'table_name': trim(parts[-1], '`')}))
