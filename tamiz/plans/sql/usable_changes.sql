-- Each change that can be applied, once.
SELECT DISTINCT *
FROM ventas_changes
WHERE op = 'D'
   OR op = 'U' AND fecha IS NOT NULL AND producto IS NOT NULL AND categoria IS NOT NULL
      AND cantidad IS NOT NULL AND precio_unitario IS NOT NULL AND total IS NOT NULL
      AND region IS NOT NULL
