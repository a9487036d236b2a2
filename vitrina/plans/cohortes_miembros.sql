-- cohortes_miembros: the expected result, written in DuckDB SQL over the raw source tables.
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
SELECT c.cohorte, strftime(f.fec_trans, '%Y-%m') AS mes_venta,
  COUNT(DISTINCT f.id_miembro) AS miembros,
  CAST(COALESCE(SUM(f.vr_venta_neto), 0) AS DECIMAL(28,2)) AS ventas_netas,
  COUNT(*) AS transacciones
FROM fv f JOIN (SELECT id_miembro, strftime(MIN(fec_registro), '%Y-%m') AS cohorte FROM cm
                WHERE fec_registro IS NOT NULL GROUP BY id_miembro) c ON f.id_miembro = c.id_miembro
WHERE f.fec_trans IS NOT NULL
GROUP BY c.cohorte, strftime(f.fec_trans, '%Y-%m')
