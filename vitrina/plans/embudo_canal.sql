-- embudo_canal: the expected result, written in DuckDB SQL over the raw source tables.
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
, v AS (SELECT DISTINCT canal_visita AS canal, id_miembro, tipo_interaccion FROM cvis WHERE id_miembro IS NOT NULL),
  b AS (SELECT DISTINCT canal_venta AS canal, id_miembro FROM fv WHERE id_miembro IS NOT NULL)
SELECT v.canal, COUNT(DISTINCT v.id_miembro) AS visitantes, COUNT(DISTINCT v.id_miembro) FILTER (WHERE v.tipo_interaccion = 'Vista producto') AS vista_producto, COUNT(DISTINCT v.id_miembro) FILTER (WHERE v.tipo_interaccion = 'Busqueda') AS busqueda, COUNT(DISTINCT v.id_miembro) FILTER (WHERE v.tipo_interaccion = 'Entrada tienda') AS entrada_tienda, COUNT(DISTINCT v.id_miembro) FILTER (WHERE v.tipo_interaccion = 'Carrito') AS carrito,
  COUNT(DISTINCT v.id_miembro) FILTER (WHERE b.id_miembro IS NOT NULL) AS compradores
FROM v LEFT JOIN b ON v.canal = b.canal AND v.id_miembro = b.id_miembro
GROUP BY v.canal
