-- clean_tiendas: the expected result, written in DuckDB SQL over the raw source tables.
WITH
ct AS (
  SELECT
    id_tienda,
    COALESCE(nom_tienda, 'SIN_DATO') AS nom_tienda,
    COALESCE(tipo_tienda, 'SIN_DATO') AS tipo_tienda,
    id_ciudad,
    COALESCE(id_pais, 'SIN_DATO') AS id_pais,
    metros_cuadrados,
    activo,
    fec_apertura
  FROM (SELECT DISTINCT * FROM mstr_tiendas) t
)
SELECT * FROM ct
