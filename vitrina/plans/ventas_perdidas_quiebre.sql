-- ventas_perdidas_quiebre: the expected result, written in DuckDB SQL over the raw source tables.
WITH
conteos AS (
  SELECT art_id, id_tienda, fec_snapshot AS fecha,
         arg_max(GREATEST(stock_fisico + stock_transito - stock_reservado, 0), id_snapshot) AS disponible
  FROM inv_stock_diario WHERE stock_fisico + stock_transito - stock_reservado IS NOT NULL GROUP BY ALL
),
inicios AS (
  SELECT art_id, id_tienda, fecha AS inicio
  FROM (SELECT *, lag(disponible) OVER (PARTITION BY art_id, id_tienda ORDER BY fecha) AS previo FROM conteos)
  WHERE disponible = 0 AND COALESCE(previo, 1) > 0
),
quiebres AS (
  SELECT i.*, (SELECT MIN(c.fecha) FROM conteos c
               WHERE c.art_id = i.art_id AND c.id_tienda = i.id_tienda AND c.fecha > i.inicio AND c.disponible > 0) AS fin
  FROM inicios i
),
limites AS (SELECT *, COALESCE(fin, (SELECT MAX(fec_snapshot) FROM inv_stock_diario)) AS termina FROM quiebres),
unidades AS (
  SELECT l.art_id, l.id_tienda, l.inicio, l.fin, l.termina,
         COALESCE(SUM(v.qty_vendida) FILTER (v.fec_trans BETWEEN l.inicio - 14 AND l.inicio), 0) / 14.0::DOUBLE AS consumo,
         COALESCE(SUM(v.qty_vendida) FILTER (v.fec_trans > l.inicio AND v.fec_trans < l.termina), 0) AS vendidas
  FROM limites l LEFT JOIN (SELECT DISTINCT * FROM trans_ventas) v ON v.art_id = l.art_id AND v.id_tienda = l.id_tienda
  GROUP BY ALL
)
SELECT art_id, id_tienda, inicio, fin, CAST(termina - inicio AS INTEGER) AS dias, CAST(consumo AS DOUBLE) AS consumo_diario,
       CAST(vendidas AS BIGINT) AS unidades_vendidas,
       CAST(GREATEST(consumo * (termina - inicio) - vendidas, 0) AS DOUBLE) AS unidades_perdidas
FROM unidades
