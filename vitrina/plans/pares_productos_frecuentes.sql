-- pares_productos_frecuentes: the expected result, written in DuckDB SQL over the raw source tables.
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
, bk AS (SELECT DISTINCT id_miembro, id_tienda, fec_trans, art_id FROM fv WHERE id_miembro IS NOT NULL AND fec_trans IS NOT NULL),
  ic AS (SELECT art_id, COUNT(*) AS n FROM bk GROUP BY art_id)
SELECT x.art_id AS art_a, y.art_id AS art_b, COUNT(*) AS cestas, MIN(ia.n) AS cestas_a, MIN(ib.n) AS cestas_b
FROM bk x JOIN bk y ON x.id_miembro = y.id_miembro AND x.id_tienda = y.id_tienda AND x.fec_trans = y.fec_trans AND x.art_id < y.art_id
JOIN ic ia ON ia.art_id = x.art_id JOIN ic ib ON ib.art_id = y.art_id
GROUP BY x.art_id, y.art_id HAVING COUNT(*) >= 3
