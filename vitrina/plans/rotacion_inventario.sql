-- rotacion_inventario: the expected result, written in DuckDB SQL over the raw source tables.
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
),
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
d AS (SELECT MAX(fec_trans) AS dmax FROM fv)
, c AS (
  SELECT art_id, id_tienda, COUNT(*) AS conteos,
    AVG(CAST(CASE WHEN stock_fisico + stock_transito - stock_reservado < 0 THEN 0
                  ELSE stock_fisico + stock_transito - stock_reservado END AS DOUBLE)) AS stock_medio
  FROM cs, d WHERE fec_snapshot >= dmax - 29 AND fec_snapshot <= dmax GROUP BY art_id, id_tienda
),
u AS (
  SELECT art_id, id_tienda, SUM(qty_vendida) AS u FROM fv, d
  WHERE fec_trans >= dmax - 29 AND fec_trans <= dmax GROUP BY art_id, id_tienda
),
r AS (
  SELECT c.art_id, c.id_tienda, c.conteos, c.stock_medio, CAST(COALESCE(u.u, 0) AS BIGINT) AS unidades,
    CASE WHEN c.stock_medio > 0 THEN CAST(COALESCE(u.u, 0) AS DOUBLE) / c.stock_medio END AS rotacion
  FROM c LEFT JOIN u ON c.art_id = u.art_id AND c.id_tienda = u.id_tienda
)
SELECT *, CASE WHEN rotacion > 0 THEN 30.0 / rotacion END AS dias_inventario FROM r
