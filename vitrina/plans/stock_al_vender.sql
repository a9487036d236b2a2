-- stock_al_vender: the expected result, written in DuckDB SQL over the raw source tables.
WITH
cs AS (SELECT DISTINCT * FROM inv_stock_diario),
cv AS (
  SELECT *, row_number() OVER () AS fila
  FROM (SELECT DISTINCT id_trans, id_miembro, id_tienda, art_id, fec_trans, COALESCE(hra_trans, 'SIN_DATO') AS hra_trans,
               qty_vendida, precio_unitario_venta, descuento_aplicado, COALESCE(tipo_pago, 'SIN_DATO') AS tipo_pago,
               COALESCE(canal_venta, 'SIN_DATO') AS canal_venta, hra_trans AS h, tipo_pago AS t, canal_venta AS c
        FROM trans_ventas)
),
pares AS (
  SELECT cv.*, cs.id_snapshot, cs.fec_snapshot, 
         CASE WHEN cs.stock_fisico + cs.stock_transito - cs.stock_reservado < 0 THEN 0
              ELSE cs.stock_fisico + cs.stock_transito - cs.stock_reservado END AS stock_disponible,
         row_number() OVER (PARTITION BY fila ORDER BY cs.fec_snapshot DESC, cs.id_snapshot DESC) AS orden
  FROM cv LEFT JOIN cs ON cs.art_id = cv.art_id AND cs.id_tienda = cv.id_tienda AND cs.fec_snapshot < cv.fec_trans
)
SELECT id_trans, art_id, id_tienda, fec_trans, qty_vendida, id_snapshot, fec_snapshot, stock_disponible,
       CAST(fec_trans - fec_snapshot AS INTEGER) AS dias_desde_conteo, stock_disponible >= qty_vendida AS suficiente
FROM pares WHERE orden = 1
