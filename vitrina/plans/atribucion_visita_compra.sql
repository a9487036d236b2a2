-- atribucion_visita_compra: the expected result, written in DuckDB SQL over the raw source tables.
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
, s AS (
  SELECT f.*, (f.id_miembro IS NOT NULL AND f.fec_trans IS NOT NULL AND EXISTS (
    SELECT 1 FROM cvis v WHERE v.id_miembro = f.id_miembro AND v.art_id = f.art_id
      AND v.canal_visita = f.canal_venta AND v.fec_visita >= f.fec_trans - 7 AND v.fec_visita <= f.fec_trans)) AS hit
  FROM fv f)
SELECT canal_venta, COUNT(*) AS ventas, COUNT(*) FILTER (WHERE hit) AS atribuidas,
  CAST(COALESCE(SUM(vr_venta_neto) FILTER (WHERE hit), 0) AS DECIMAL(28,2)) AS ventas_netas_atribuidas,
  CAST(COUNT(*) FILTER (WHERE hit) AS DOUBLE) / COUNT(*) AS tasa
FROM s GROUP BY canal_venta
