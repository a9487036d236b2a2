-- tasa_devolucion_tienda: the expected result, written in DuckDB SQL over the raw source tables.
WITH
cv AS (
  SELECT
    id_trans,
    id_miembro,
    id_tienda,
    art_id,
    fec_trans,
    COALESCE(hra_trans, 'SIN_DATO') AS hra_trans,
    qty_vendida,
    precio_unitario_venta,
    descuento_aplicado,
    COALESCE(tipo_pago, 'SIN_DATO') AS tipo_pago,
    COALESCE(canal_venta, 'SIN_DATO') AS canal_venta
  FROM (SELECT DISTINCT * FROM trans_ventas) t
),
fv AS (
  SELECT
    id_trans, id_miembro, id_tienda, art_id, fec_trans, hra_trans, qty_vendida,
    precio_unitario_venta, descuento_aplicado,
    CAST(CASE WHEN qty_vendida * precio_unitario_venta - descuento_aplicado < 0 THEN 0
              ELSE qty_vendida * precio_unitario_venta - descuento_aplicado END AS DECIMAL(18,2)) AS vr_venta_neto,
    tipo_pago, canal_venta,
    COALESCE(descuento_aplicado > 0, false) AS ind_descuento
  FROM cv
),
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
SELECT COALESCE(s.id_tienda, r.id_tienda) AS id_tienda,
  CAST(COALESCE(s.v, 0) AS BIGINT) AS unidades_vendidas,
  CAST(COALESCE(r.d, 0) AS BIGINT) AS unidades_devueltas,
  CASE WHEN COALESCE(s.v, 0) > 0 THEN CAST(COALESCE(r.d, 0) AS DOUBLE) / s.v END AS tasa
FROM (SELECT id_tienda, SUM(qty_vendida) AS v FROM fv GROUP BY id_tienda) s
FULL OUTER JOIN (SELECT id_tienda, SUM(qty_devuelta) AS d FROM cd GROUP BY id_tienda) r
  ON s.id_tienda = r.id_tienda
