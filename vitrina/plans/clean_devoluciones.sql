-- clean_devoluciones: the expected result, written in DuckDB SQL over the raw source tables.
WITH
cd AS (
  SELECT
    id_devolucion,
    id_trans_origen,
    art_id,
    id_tienda,
    fec_devolucion,
    qty_devuelta,
    COALESCE(motivo_cod, 'SIN_DATO') AS motivo_cod,
    COALESCE(canal_devolucion, 'SIN_DATO') AS canal_devolucion,
    COALESCE(estado_devolucion, 'SIN_DATO') AS estado_devolucion,
    vr_reembolso
  FROM (SELECT DISTINCT * FROM post_devoluciones) t
)
SELECT * FROM cd
