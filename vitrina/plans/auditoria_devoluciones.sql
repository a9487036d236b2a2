-- auditoria_devoluciones: the expected result, written in DuckDB SQL over the raw source tables.
WITH
fv AS (
  SELECT id_trans, art_id, fec_trans, qty_vendida,
         CAST(CASE WHEN qty_vendida * precio_unitario_venta - descuento_aplicado < 0 THEN 0
                   ELSE qty_vendida * precio_unitario_venta - descuento_aplicado END AS DECIMAL(18,2)) AS neto
  FROM (SELECT DISTINCT * FROM trans_ventas) t
),
r AS (
  SELECT * FROM (SELECT DISTINCT * FROM post_devoluciones) t
  WHERE COALESCE(estado_devolucion, 'SIN_DATO') <> 'Rechazada'
),
back AS (
  SELECT id_trans_origen, COUNT(*) AS devoluciones, CAST(SUM(qty_devuelta) AS BIGINT) AS unidades_devueltas,
         CAST(COALESCE(SUM(vr_reembolso), 0) AS DECIMAL(28,2)) AS reembolso, MIN(fec_devolucion) AS primera,
         BOOL_OR(NOT EXISTS (SELECT 1 FROM fv WHERE fv.id_trans = r.id_trans_origen AND fv.art_id = r.art_id)) AS ajeno
  FROM r
  GROUP BY id_trans_origen
),
sold AS (
  SELECT id_trans, MAX(qty_vendida) AS unidades_vendidas, MAX(neto) AS valor_pagado, MIN(fec_trans) AS fecha
  FROM fv GROUP BY id_trans
),
flags AS (
  SELECT b.id_trans_origen, devoluciones, unidades_devueltas, unidades_vendidas, reembolso, valor_pagado,
         s.id_trans IS NULL AS sin_venta,
         COALESCE(unidades_devueltas > unidades_vendidas, false) AS exceso_unidades,
         COALESCE(reembolso > valor_pagado, false) AS exceso_reembolso,
         s.id_trans IS NOT NULL AND ajeno AS otro_producto,
         COALESCE(primera < fecha, false) AS antes_de_venta
  FROM back b LEFT JOIN sold s ON b.id_trans_origen = s.id_trans
)
SELECT * FROM flags
WHERE sin_venta OR exceso_unidades OR exceso_reembolso OR otro_producto OR antes_de_venta
