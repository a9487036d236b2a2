-- plan_abastecimiento: the expected result, written in DuckDB SQL over the raw source tables.
WITH
counts AS (
  SELECT art_id, id_tienda, stock_minimo_config, stock_maximo_config,
         GREATEST(0, stock_fisico + stock_transito - stock_reservado) AS libre
  FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY art_id, id_tienda ORDER BY id_snapshot DESC) AS puesto
        FROM inv_stock_diario WHERE fec_snapshot = (SELECT MAX(fec_snapshot) FROM inv_stock_diario)) t
  WHERE puesto = 1 AND stock_fisico + stock_transito - stock_reservado IS NOT NULL
),
stores AS (SELECT DISTINCT id_tienda, id_pais FROM mstr_tiendas),
takers AS (
  SELECT art_id, id_pais, c.id_tienda, stock_minimo_config - libre AS units,
         SUM(stock_minimo_config - libre) OVER (
           PARTITION BY art_id, id_pais ORDER BY stock_minimo_config - libre DESC, c.id_tienda ROWS UNBOUNDED PRECEDING) AS upto
  FROM counts c LEFT JOIN stores s ON s.id_tienda = c.id_tienda
  WHERE libre < stock_minimo_config
),
givers AS (
  SELECT art_id, id_pais, c.id_tienda, libre - stock_maximo_config AS units,
         SUM(libre - stock_maximo_config) OVER (
           PARTITION BY art_id, id_pais ORDER BY libre - stock_maximo_config DESC, c.id_tienda ROWS UNBOUNDED PRECEDING) AS upto
  FROM counts c JOIN stores s ON s.id_tienda = c.id_tienda
  WHERE libre >= stock_minimo_config AND libre > stock_maximo_config AND id_pais IS NOT NULL
),
moved AS (
  SELECT t.art_id, t.id_tienda AS taker, g.id_tienda AS giver,
         LEAST(t.upto, g.upto) - GREATEST(t.upto - t.units, g.upto - g.units) AS units
  FROM takers t JOIN givers g ON t.art_id = g.art_id AND t.id_pais = g.id_pais
   AND t.upto > g.upto - g.units AND g.upto > t.upto - t.units
),
served AS (SELECT art_id, taker, SUM(units) AS units FROM moved GROUP BY art_id, taker)
SELECT art_id, taker AS id_tienda_destino, giver AS id_tienda_origen, 'TRASLADO' AS tipo,
       CAST(NULL AS BIGINT) AS id_proveedor, CAST(units AS BIGINT) AS unidades
FROM moved
UNION ALL
SELECT t.art_id, t.id_tienda, NULL, 'COMPRA', (SELECT MIN(id_proveedor) FROM mstr_articulos a WHERE a.art_id = t.art_id),
       CAST(t.units - COALESCE(s.units, 0) AS BIGINT)
FROM takers t LEFT JOIN served s ON s.art_id = t.art_id AND s.taker = t.id_tienda
WHERE t.units > COALESCE(s.units, 0)
