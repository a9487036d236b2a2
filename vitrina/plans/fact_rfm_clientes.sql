-- fact_rfm_clientes: the expected result, written in DuckDB SQL over the raw source tables.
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
d AS (SELECT MAX(fec_trans) AS dmax FROM fv),
m AS (
  SELECT id_miembro, MAX(fec_trans) AS ultima_transaccion, COUNT(*) AS frecuencia,
         CAST(COALESCE(SUM(vr_venta_neto), 0) AS DECIMAL(28,2)) AS monto
  FROM fv, d
  WHERE id_miembro IS NOT NULL AND fec_trans >= dmax - 90 AND fec_trans <= dmax
  GROUP BY id_miembro
),
m2 AS (SELECT m.*, CAST(dmax - ultima_transaccion AS INTEGER) AS recency, dmax FROM m, d),
rk AS (
  SELECT *,
    COUNT(*) OVER () AS n,
    ROW_NUMBER() OVER (ORDER BY recency, id_miembro) AS rr,
    ROW_NUMBER() OVER (ORDER BY frecuencia, id_miembro) AS rf,
    ROW_NUMBER() OVER (ORDER BY monto, id_miembro) AS rm
  FROM m2
),
sc AS (
  SELECT *, 6 - CAST(CASE WHEN n <= 1 THEN 1 WHEN 5 * (rr - 1) <= (n - 1) * 1 THEN 1 WHEN 5 * (rr - 1) <= (n - 1) * 2 THEN 2 WHEN 5 * (rr - 1) <= (n - 1) * 3 THEN 3 WHEN 5 * (rr - 1) <= (n - 1) * 4 THEN 4 ELSE 5 END AS INTEGER) AS score_r, CAST(CASE WHEN n <= 1 THEN 1 WHEN 5 * (rf - 1) <= (n - 1) * 1 THEN 1 WHEN 5 * (rf - 1) <= (n - 1) * 2 THEN 2 WHEN 5 * (rf - 1) <= (n - 1) * 3 THEN 3 WHEN 5 * (rf - 1) <= (n - 1) * 4 THEN 4 ELSE 5 END AS INTEGER) AS score_f, CAST(CASE WHEN n <= 1 THEN 1 WHEN 5 * (rm - 1) <= (n - 1) * 1 THEN 1 WHEN 5 * (rm - 1) <= (n - 1) * 2 THEN 2 WHEN 5 * (rm - 1) <= (n - 1) * 3 THEN 3 WHEN 5 * (rm - 1) <= (n - 1) * 4 THEN 4 ELSE 5 END AS INTEGER) AS score_m
  FROM rk
),
sc2 AS (
  SELECT *, CAST(score_r + score_f + score_m AS INTEGER) AS puntaje_rfm FROM sc
),
sc3 AS (
  SELECT *, ROW_NUMBER() OVER (ORDER BY puntaje_rfm, id_miembro) AS rp FROM sc2
),
rfm AS (
  SELECT id_miembro, ultima_transaccion, frecuencia, monto, recency, score_r, score_f, score_m,
    'R' || score_r || '-F' || score_f || '-M' || score_m AS segmento_rfm,
    puntaje_rfm,
    ['Bajo valor', 'En riesgo', 'Potencial', 'Alto valor', 'Champions'][CAST(CASE WHEN n <= 1 THEN 1 WHEN 5 * (rp - 1) <= (n - 1) * 1 THEN 1 WHEN 5 * (rp - 1) <= (n - 1) * 2 THEN 2 WHEN 5 * (rp - 1) <= (n - 1) * 3 THEN 3 WHEN 5 * (rp - 1) <= (n - 1) * 4 THEN 4 ELSE 5 END AS INTEGER)] AS segmento_cliente,
    dmax AS fecha_actualizacion,
    strftime(dmax, '%G-W%V') AS semana_actualizacion
  FROM sc3
)
SELECT * FROM rfm
