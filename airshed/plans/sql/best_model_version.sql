WITH r AS (
  SELECT DISTINCT model_name, version, metrics['r2'] AS r2, algorithm, artifact_path FROM model_versions
),
k AS (
  SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY r2 DESC, version) AS rn
  FROM r WHERE r2 IS NOT NULL AND NOT isnan(r2)
)
SELECT model_name, version, r2, algorithm, artifact_path FROM k WHERE rn = 1
