-- clean_proveedores: the expected result, written in DuckDB SQL over the raw source tables.
WITH
cp AS (
  SELECT
    id_proveedor,
    COALESCE(razon_social, 'SIN_DATO') AS razon_social,
    COALESCE(pais_origen, 'SIN_DATO') AS pais_origen,
    tiempo_repo_dias,
    calificacion_calidad,
    activo
  FROM (SELECT DISTINCT * FROM mstr_proveedores) t
)
SELECT * FROM cp
