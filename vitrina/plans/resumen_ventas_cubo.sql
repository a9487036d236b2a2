-- resumen_ventas_cubo: the expected result, written in DuckDB SQL over the raw source tables.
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
ct AS (
  SELECT
    id_tienda,
    COALESCE(nom_tienda, 'SIN_DATO') AS nom_tienda,
    COALESCE(tipo_tienda, 'SIN_DATO') AS tipo_tienda,
    id_ciudad,
    COALESCE(id_pais, 'SIN_DATO') AS id_pais,
    metros_cuadrados,
    activo,
    fec_apertura
  FROM (SELECT DISTINCT * FROM mstr_tiendas) t
)
SELECT id_pais, canal_venta, mes,
  GROUPING(id_pais) = 1 AS nivel_pais, GROUPING(canal_venta) = 1 AS nivel_canal, GROUPING(mes) = 1 AS nivel_mes,
  CAST(COALESCE(SUM(vr_venta_neto), 0) AS DECIMAL(28,2)) AS ventas_netas, COUNT(*) AS transacciones
FROM (SELECT f.*, t.id_pais, strftime(f.fec_trans, '%Y-%m') AS mes FROM fv f JOIN ct t ON f.id_tienda = t.id_tienda
      WHERE f.fec_trans IS NOT NULL) b
GROUP BY CUBE (id_pais, canal_venta, mes)
