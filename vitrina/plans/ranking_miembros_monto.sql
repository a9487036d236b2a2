-- ranking_miembros_monto: the expected result, written in DuckDB SQL over the raw source tables.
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
)
SELECT id_miembro, monto, compras, ROW_NUMBER() OVER (ORDER BY monto DESC, id_miembro) AS posicion
FROM (SELECT id_miembro, CAST(COALESCE(SUM(vr_venta_neto), 0) AS DECIMAL(28,2)) AS monto, COUNT(*) AS compras
      FROM fv WHERE id_miembro IS NOT NULL GROUP BY id_miembro) t
