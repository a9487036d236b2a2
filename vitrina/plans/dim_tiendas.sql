-- dim_tiendas: the expected result, written in DuckDB SQL over the raw source tables.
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
SELECT id_tienda, nom_tienda,
  CASE tipo_tienda WHEN 'Hipermercado' THEN 'HIPERMERCADO' WHEN 'Supermercado' THEN 'SUPERMERCADO' WHEN 'Conveniencia' THEN 'CONVENIENCIA' WHEN 'Ecommerce' THEN 'ECOMMERCE' ELSE tipo_tienda END AS tipo_tienda,
  id_ciudad, id_pais, metros_cuadrados, activo, fec_apertura,
  CASE id_pais WHEN 'CO' THEN 'Colombia' WHEN 'MX' THEN 'Mexico' WHEN 'CL' THEN 'Chile' WHEN 'PE' THEN 'Peru' WHEN 'EC' THEN 'Ecuador' END AS pais,
  'Ciudad_' || CAST(id_ciudad AS VARCHAR) AS ciudad,
  CASE WHEN id_pais IN ('CO', 'EC', 'PE') THEN 'ANDINA' WHEN id_pais = 'MX' THEN 'NORTE' ELSE 'SUR' END AS zona_distribucion
FROM ct
