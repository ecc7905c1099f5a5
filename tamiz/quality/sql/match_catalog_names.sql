-- DuckDB measures edit distance in bytes, so each pair is first respelled in one-byte letters.
WITH unlisted AS (
    SELECT campo, valor, count(*) AS row_count
    FROM (UNPIVOT ${clean_text_fields} ON producto, categoria, region, vendedor
          INTO NAME campo VALUE valor)
    ANTI JOIN catalogo USING (campo, valor)
    WHERE valor <> '' AND NOT (campo = 'vendedor' AND valor = 'Sin asignar')
    GROUP BY ALL
),
pairs AS (
    SELECT campo, u.valor, c.valor AS suggestion, u.wide || c.wide AS wide_letters,
           array_to_string([chr(code::int) FOR code IN range(65, 91)], '') AS capitals,
           levenshtein(translate(lower(u.valor), wide_letters, capitals),
                       translate(lower(c.valor), wide_letters, capitals))::int AS distance
    FROM (SELECT *, regexp_replace(lower(valor), '[[:ascii:]]', '', 'g') AS wide FROM unlisted) u
    JOIN (SELECT *, regexp_replace(lower(valor), '[[:ascii:]]', '', 'g') AS wide FROM catalogo) c
        USING (campo)
    WHERE abs(length(u.valor) - length(c.valor)) <= 2
)
SELECT campo, valor, row_count, suggestion, distance
FROM unlisted
LEFT JOIN (FROM pairs WHERE distance <= 2) USING (campo, valor)
QUALIFY row_number() OVER (PARTITION BY campo, valor ORDER BY distance, suggestion) = 1
