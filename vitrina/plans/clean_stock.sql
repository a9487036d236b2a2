-- clean_stock: the expected result, written in DuckDB SQL over the raw source tables.
WITH
cs AS (
  SELECT
    id_snapshot,
    art_id,
    id_tienda,
    fec_snapshot,
    stock_fisico,
    stock_transito,
    stock_reservado,
    stock_minimo_config,
    stock_maximo_config
  FROM (SELECT DISTINCT * FROM inv_stock_diario) t
)
SELECT * FROM cs
