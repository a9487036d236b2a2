-- alarmas_ventas_tienda: the expected result, written in DuckDB SQL over the raw source tables.
WITH
cv AS (SELECT DISTINCT * FROM trans_ventas),
dia AS (SELECT id_tienda, fec_trans AS fecha, COUNT(*) AS ventas FROM cv WHERE fec_trans IS NOT NULL GROUP BY ALL),
primera AS (SELECT id_tienda, MIN(fecha) AS desde FROM dia GROUP BY ALL),
calendario AS (
  SELECT id_tienda, desde, CAST(unnest(generate_series(desde, (SELECT MAX(fecha) FROM dia), INTERVAL 1 DAY)) AS DATE) AS fecha
  FROM primera
),
todas AS (
  SELECT c.id_tienda, c.desde, c.fecha, COALESCE(d.ventas, 0) AS ventas
  FROM calendario c LEFT JOIN dia d ON d.id_tienda = c.id_tienda AND d.fecha = c.fecha
),
antes AS (
  SELECT a.id_tienda, a.fecha, a.ventas, b.ventas AS v, median(b.ventas) OVER (PARTITION BY a.id_tienda, a.fecha) AS habitual
  FROM todas a JOIN todas b ON b.id_tienda = a.id_tienda AND (a.fecha - b.fecha) BETWEEN 7 AND 56 AND (a.fecha - b.fecha) % 7 = 0
  WHERE a.fecha - 56 >= a.desde
),
juicio AS (
  SELECT id_tienda, fecha, ventas, habitual, median(abs(v - habitual)) AS desviacion FROM antes GROUP BY ALL
)
SELECT id_tienda, fecha, ventas, CAST(habitual AS DOUBLE) AS habitual, CAST(desviacion AS DOUBLE) AS desviacion,
       CAST(greatest(habitual - 4 * greatest(desviacion, sqrt(habitual)), 0) AS DOUBLE) AS minimo_esperado,
       ventas < greatest(habitual - 4 * greatest(desviacion, sqrt(habitual)), 0) AS alarma
FROM juicio
