-- clean_visitas: the expected result, written in DuckDB SQL over the raw source tables.
WITH
cvis AS (
  SELECT
    id_visita,
    id_miembro,
    id_tienda,
    art_id,
    fec_visita,
    COALESCE(canal_visita, 'SIN_DATO') AS canal_visita,
    COALESCE(tipo_interaccion, 'SIN_DATO') AS tipo_interaccion
  FROM (SELECT DISTINCT * FROM mkt_visitas_canal) t
)
SELECT * FROM cvis
