-- consumo_promedio_diario: the expected result, written in DuckDB SQL over the raw source tables.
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
d AS (SELECT MAX(fec_trans) AS dmax FROM fv)
SELECT art_id, id_tienda, CAST(SUM(qty_vendida) AS BIGINT) AS unidades, CAST(SUM(qty_vendida) AS DOUBLE) / 14.0 AS promedio
FROM fv, d WHERE fec_trans >= dmax - 14 AND fec_trans <= dmax GROUP BY art_id, id_tienda
