-- vista_dashboard_ejecutivo: the expected result, written in DuckDB SQL over the raw source tables.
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
),
dash AS (
  SELECT fec_trans, pais, id_tienda, nom_tienda, canal_venta, categoria,
    CAST(COALESCE(SUM(vr_venta_neto), 0) AS DECIMAL(28,2)) AS ventas_totales,
    COUNT(*) AS cantidad_ventas,
    CAST(SUM(qty_vendida) AS BIGINT) AS unidades_vendidas,
    CAST(CAST(COALESCE(SUM(vr_venta_neto), 0) AS DECIMAL(28,2)) AS DOUBLE) / COUNT(*) AS ticket_promedio
  FROM (
    SELECT f.*, a.id_categ_n1 AS categoria, t.nom_tienda, CASE t.id_pais WHEN 'CO' THEN 'Colombia' WHEN 'MX' THEN 'Mexico' WHEN 'CL' THEN 'Chile' WHEN 'PE' THEN 'Peru' WHEN 'EC' THEN 'Ecuador' END AS pais
    FROM fv f JOIN ca a ON f.art_id = a.art_id JOIN ct t ON f.id_tienda = t.id_tienda
  ) b
  WHERE fec_trans IS NOT NULL AND pais IS NOT NULL AND id_tienda IS NOT NULL AND nom_tienda IS NOT NULL
    AND canal_venta IS NOT NULL AND categoria IS NOT NULL
  GROUP BY fec_trans, pais, id_tienda, nom_tienda, canal_venta, categoria
)
SELECT * FROM dash
