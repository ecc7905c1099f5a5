-- The raw feed with null markers turned into nulls.
SELECT row_order, received_at,
       CASE WHEN COLUMNS(* EXCLUDE (row_order, received_at)) NOT IN (
           '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND',
           '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'
       ) THEN COLUMNS(* EXCLUDE (row_order, received_at)) END AS '\0'
FROM ventas_raw
