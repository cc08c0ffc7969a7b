-- uses: literal_dictionary
-- Each literal first becomes a private-use character that stands for its code, so this holds for plans without those.
WITH placeholders AS (
    SELECT *, chr(1048576 + dense_rank() OVER (ORDER BY code)::INT) AS placeholder FROM literal_dictionary
), turns AS (
    SELECT collection_id, file_name,
        list([literal, placeholder] ORDER BY length(literal) DESC, literal) || list(DISTINCT [placeholder, code])
            AS steps
    FROM selected_plans JOIN placeholders USING (collection_id)
    WHERE contains(plan_text, literal)
    GROUP BY collection_id, file_name
)
SELECT collection_id, file_name,
    list_reduce([[plan_text]] || coalesce(steps, []), lambda done, step: [replace(done[1], step[1], step[2])])[1]
        AS masked_text
FROM selected_plans LEFT JOIN turns USING (collection_id, file_name)
