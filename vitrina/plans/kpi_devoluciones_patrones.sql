-- kpi_devoluciones_patrones: the expected result, written in DuckDB SQL over the raw source tables.
WITH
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
ca AS (
  SELECT
    art_id,
    COALESCE(cod_barra, 'SIN_DATO') AS cod_barra,
    COALESCE(desc_art, 'SIN_DATO') AS desc_art,
    COALESCE(id_categ_n1, 'SIN_DATO') AS id_categ_n1,
    id_categ_n2,
    id_categ_n3,
    id_proveedor,
    precio_lista,
    peso_kg,
    COALESCE(unid_medida, 'SIN_DATO') AS unid_medida,
    activo,
    fec_alta
  FROM (SELECT DISTINCT * FROM mstr_articulos) t
),
cp AS (
  SELECT
    id_proveedor,
    COALESCE(razon_social, 'SIN_DATO') AS razon_social,
    COALESCE(pais_origen, 'SIN_DATO') AS pais_origen,
    tiempo_repo_dias,
    calificacion_calidad,
    activo
  FROM (SELECT DISTINCT * FROM mstr_proveedores) t
),
fd AS (
  SELECT
    r.*, v.precio_unitario_venta, v.canal_venta, a.id_categ_n1, a.id_proveedor, p.razon_social,
    CASE r.motivo_cod WHEN 'DEFECTO' THEN 'Producto defectuoso' WHEN 'TALLA' THEN 'Problema de talla' WHEN 'GARANTIA' THEN 'Garantia' WHEN 'CLIENTE' THEN 'Decision del cliente' WHEN 'OTRO' THEN 'Otro motivo' ELSE 'No informado' END AS motivo_desc,
    CAST(r.qty_devuelta * v.precio_unitario_venta AS DECIMAL(18,2)) AS vr_devolucion_estimado
  FROM cd r
  LEFT JOIN cv v ON r.id_trans_origen = v.id_trans
  LEFT JOIN ca a ON r.art_id = a.art_id
  LEFT JOIN cp p ON a.id_proveedor = p.id_proveedor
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
seg AS (
  SELECT a.id_categ_n1, a.id_proveedor, f.canal_venta,
         COUNT(*) AS transacciones_venta,
         CAST(SUM(f.qty_vendida) AS BIGINT) AS unidades_vendidas,
         CAST(COALESCE(SUM(f.vr_venta_neto), 0) AS DECIMAL(28,2)) AS ventas_netas
  FROM fv f JOIN ca a ON f.art_id = a.art_id
  WHERE a.id_categ_n1 IS NOT NULL AND a.id_proveedor IS NOT NULL AND f.canal_venta IS NOT NULL
  GROUP BY a.id_categ_n1, a.id_proveedor, f.canal_venta
),
ret AS (
  SELECT motivo_desc, id_categ_n1, id_proveedor, razon_social, canal_devolucion,
         COUNT(*) AS devoluciones, CAST(SUM(qty_devuelta) AS BIGINT) AS unidades_devueltas,
         CAST(COALESCE(SUM(vr_devolucion_estimado), 0) AS DECIMAL(28,2)) AS valor_devolucion
  FROM fd
  WHERE motivo_desc IS NOT NULL AND id_categ_n1 IS NOT NULL AND id_proveedor IS NOT NULL
    AND razon_social IS NOT NULL AND canal_devolucion IS NOT NULL
  GROUP BY motivo_desc, id_categ_n1, id_proveedor, razon_social, canal_devolucion
),
kdp AS (
  SELECT r.*, s.transacciones_venta, s.unidades_vendidas, s.ventas_netas,
    CASE WHEN s.unidades_vendidas > 0 THEN CAST(r.unidades_devueltas AS DOUBLE) / s.unidades_vendidas ELSE 0.0 END AS tasa_devolucion_unidades
  FROM ret r
  LEFT JOIN seg s ON r.id_categ_n1 = s.id_categ_n1 AND r.id_proveedor = s.id_proveedor AND r.canal_devolucion = s.canal_venta
)
SELECT * FROM kdp
