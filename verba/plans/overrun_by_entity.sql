-- Net overrun per legal entity (name, tax_id) over the views `institutions`
-- and `executions`. Executions are summed per institution id first, so the
-- join and the final grouping see one row per id.
WITH per_id AS (
  SELECT institution_id, SUM(total_value - contract_value) AS net
  FROM executions
  WHERE institution_id IS NOT NULL AND institution_id <> -1
  GROUP BY institution_id
)
SELECT i.name, i.tax_id, CAST(SUM(p.net) AS DECIMAL(21,0)) AS overrun
FROM per_id p
JOIN institutions i ON i.institution_id = p.institution_id
GROUP BY i.name, i.tax_id
HAVING SUM(p.net) > 0
