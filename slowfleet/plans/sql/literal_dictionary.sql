-- uses: quoted_literals, condition_literals
SELECT *, ${code_of_literal} AS code FROM (FROM quoted_literals UNION FROM condition_literals)
