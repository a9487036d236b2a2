-- top_productos_categoria: the expected result, written in DuckDB SQL over the raw source tables.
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
SELECT id_categ_n1, posicion, art_id, ventas_netas, unidades FROM (
  SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY id_categ_n1 ORDER BY ventas_netas DESC, art_id) AS INTEGER) AS posicion
  FROM (SELECT a.id_categ_n1, f.art_id, CAST(COALESCE(SUM(f.vr_venta_neto), 0) AS DECIMAL(28,2)) AS ventas_netas,
               CAST(SUM(f.qty_vendida) AS BIGINT) AS unidades
        FROM fv f JOIN ca a ON f.art_id = a.art_id GROUP BY a.id_categ_n1, f.art_id) p
) r WHERE posicion <= 10
