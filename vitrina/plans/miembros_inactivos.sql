-- miembros_inactivos: the expected result, written in DuckDB SQL over the raw source tables.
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
d AS (SELECT MAX(fec_trans) AS dmax FROM fv),
cm AS (
  SELECT
    id_miembro,
    fec_registro,
    id_ciudad,
    COALESCE(genero, 'SIN_DATO') AS genero,
    COALESCE(rango_edad, 'SIN_DATO') AS rango_edad,
    COALESCE(canal_pref, 'SIN_DATO') AS canal_pref,
    activo,
    fec_ultima_compra,
    sha256(COALESCE(genero, 'SIN_DATO')) AS genero_hash,
    sha256(COALESCE(rango_edad, 'SIN_DATO')) AS rango_edad_hash
  FROM (SELECT DISTINCT * FROM crm_miembros) t
)
SELECT a.id_miembro, l.ultima_compra, CAST((SELECT dmax FROM d) - l.ultima_compra AS INTEGER) AS dias_sin_compra
FROM (SELECT DISTINCT id_miembro FROM cm WHERE activo) a
LEFT JOIN (SELECT id_miembro, MAX(fec_trans) AS ultima_compra FROM fv
           WHERE id_miembro IS NOT NULL AND fec_trans IS NOT NULL GROUP BY id_miembro) l ON a.id_miembro = l.id_miembro
WHERE NOT EXISTS (SELECT 1 FROM fv, d WHERE fv.id_miembro = a.id_miembro AND fv.fec_trans >= dmax - 180 AND fv.fec_trans <= dmax)
