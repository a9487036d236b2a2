-- conciliacion_inventario: the expected result, written in DuckDB SQL over the raw source tables.
WITH
conteos AS (
  SELECT art_id, id_tienda, fec_snapshot, arg_max(stock_fisico, id_snapshot) AS stock_fisico
  FROM inv_stock_diario WHERE stock_fisico IS NOT NULL GROUP BY ALL
),
pares AS (
  SELECT *, lag(fec_snapshot) OVER w AS fec_anterior, lag(stock_fisico) OVER w AS stock_anterior
  FROM conteos WINDOW w AS (PARTITION BY art_id, id_tienda ORDER BY fec_snapshot)
),
unidades AS (
  SELECT p.*,
    COALESCE((SELECT SUM(v.qty_vendida) FROM (SELECT DISTINCT * FROM trans_ventas) v
              WHERE v.art_id = p.art_id AND v.id_tienda = p.id_tienda
                AND v.fec_trans > p.fec_anterior AND v.fec_trans <= p.fec_snapshot), 0) AS vendidas,
    COALESCE((SELECT SUM(d.qty_devuelta) FROM (SELECT DISTINCT * FROM post_devoluciones) d
              WHERE d.art_id = p.art_id AND d.id_tienda = p.id_tienda AND d.estado_devolucion IS DISTINCT FROM 'Rechazada'
                AND d.fec_devolucion > p.fec_anterior AND d.fec_devolucion <= p.fec_snapshot), 0) AS devueltas
  FROM pares p WHERE p.fec_anterior IS NOT NULL
)
SELECT art_id, id_tienda, fec_snapshot, fec_anterior, CAST(stock_anterior AS BIGINT) AS stock_anterior,
       CAST(stock_fisico AS BIGINT) AS stock_fisico, CAST(vendidas AS BIGINT) AS unidades_vendidas,
       CAST(devueltas AS BIGINT) AS unidades_devueltas,
       CAST(stock_fisico - (stock_anterior - vendidas + devueltas) AS BIGINT) AS diferencia
FROM unidades
