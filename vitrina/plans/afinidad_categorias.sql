-- afinidad_categorias: the expected result, written in DuckDB SQL over the raw source tables.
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
)
, mc AS (SELECT DISTINCT f.id_miembro, a.id_categ_n1 AS cat FROM fv f JOIN ca a ON f.art_id = a.art_id WHERE f.id_miembro IS NOT NULL),
  cc AS (SELECT cat, COUNT(*) AS n FROM mc GROUP BY cat)
SELECT x.cat AS categoria_a, y.cat AS categoria_b, COUNT(*) AS miembros_ambas,
  MIN(ca_.n) AS miembros_a, MIN(cb_.n) AS miembros_b
FROM mc x JOIN mc y ON x.id_miembro = y.id_miembro AND x.cat < y.cat
JOIN cc ca_ ON ca_.cat = x.cat JOIN cc cb_ ON cb_.cat = y.cat
GROUP BY x.cat, y.cat
