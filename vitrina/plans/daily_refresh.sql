-- daily_refresh: the expected result, written in DuckDB SQL over the raw source tables.
WITH
cp AS (
  SELECT
    id_proveedor,
    COALESCE(razon_social, 'SIN_DATO') AS razon_social,
    COALESCE(pais_origen, 'SIN_DATO') AS pais_origen,
    tiempo_repo_dias,
    calificacion_calidad,
    activo
  FROM (SELECT DISTINCT * FROM mstr_proveedores) t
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
cm AS (
  SELECT
    id_miembro,
    fec_registro,
    id_ciudad,
    COALESCE(genero, 'SIN_DATO') AS genero,
    COALESCE(rango_edad, 'SIN_DATO') AS rango_edad,
    COALESCE(canal_pref, 'SIN_DATO') AS canal_pref,
    activo,
    fec_ultima_compra,
    sha256(COALESCE(genero, 'SIN_DATO')) AS genero_hash,
    sha256(COALESCE(rango_edad, 'SIN_DATO')) AS rango_edad_hash
  FROM (SELECT DISTINCT * FROM crm_miembros) t
),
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
cvis AS (
  SELECT
    id_visita,
    id_miembro,
    id_tienda,
    art_id,
    fec_visita,
    COALESCE(canal_visita, 'SIN_DATO') AS canal_visita,
    COALESCE(tipo_interaccion, 'SIN_DATO') AS tipo_interaccion
  FROM (SELECT DISTINCT * FROM mkt_visitas_canal) t
),
cs AS (
  SELECT
    id_snapshot,
    art_id,
    id_tienda,
    fec_snapshot,
    stock_fisico,
    stock_transito,
    stock_reservado,
    stock_minimo_config,
    stock_maximo_config
  FROM (SELECT DISTINCT * FROM inv_stock_diario) t
),
cd AS (
  SELECT
    id_devolucion,
    id_trans_origen,
    art_id,
    id_tienda,
    fec_devolucion,
    qty_devuelta,
    COALESCE(motivo_cod, 'SIN_DATO') AS motivo_cod,
    COALESCE(canal_devolucion, 'SIN_DATO') AS canal_devolucion,
    COALESCE(estado_devolucion, 'SIN_DATO') AS estado_devolucion,
    vr_reembolso
  FROM (SELECT DISTINCT * FROM post_devoluciones) t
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
dimp AS (
  SELECT a.art_id, a.cod_barra, a.desc_art, a.id_categ_n1, a.id_categ_n2, a.id_categ_n3, a.id_proveedor,
    a.precio_lista, a.peso_kg, a.unid_medida, a.activo AS activo_x, a.fec_alta,
    p.razon_social, p.pais_origen, p.tiempo_repo_dias, p.calificacion_calidad, p.activo AS activo_y,
    a.id_categ_n1 AS categoria_nivel_1, a.id_categ_n2 AS categoria_nivel_2, a.id_categ_n3 AS categoria_nivel_3,
    CAST(a.precio_lista * 0.30 AS DECIMAL(20,4)) AS margen_estimado
  FROM ca a LEFT JOIN cp p ON a.id_proveedor = p.id_proveedor
),
d AS (SELECT MAX(fec_trans) AS dmax FROM fv),
cons AS (
  SELECT art_id, id_tienda, CAST(SUM(qty_vendida) AS DOUBLE) / 14.0 AS rate
  FROM fv, d
  WHERE fec_trans >= dmax - 14 AND fec_trans <= dmax
  GROUP BY art_id, id_tienda
),
snap AS (SELECT * FROM cs WHERE fec_snapshot = (SELECT MAX(fec_snapshot) FROM cs)),
inv AS (
  SELECT s.*, COALESCE(c.rate, 0.0) AS r, a.id_proveedor, a.id_categ_n1,
         COALESCE(CAST(p.tiempo_repo_dias AS DOUBLE), 0.0) AS lead, p.razon_social,
         CASE WHEN s.stock_fisico + s.stock_transito - s.stock_reservado < 0 THEN 0
              ELSE s.stock_fisico + s.stock_transito - s.stock_reservado END AS disp
  FROM snap s
  LEFT JOIN cons c ON s.art_id = c.art_id AND s.id_tienda = c.id_tienda
  LEFT JOIN ca a ON s.art_id = a.art_id
  LEFT JOIN cp p ON a.id_proveedor = p.id_proveedor
),
fi AS (
  SELECT
    id_snapshot, art_id, id_tienda, fec_snapshot, stock_fisico, stock_transito, stock_reservado,
    stock_minimo_config, stock_maximo_config,
    r AS promedio_consumo_14dias, id_proveedor, id_categ_n1, lead AS tiempo_repo_dias, razon_social,
    CAST(disp AS BIGINT) AS stock_disponible,
    CASE WHEN r > 0 THEN CAST(disp AS DOUBLE) / r ELSE 999.0 END AS cobertura_dias,
    r * 7.0 AS demanda_estimada_7dias,
    r * lead AS demanda_durante_reabastecimiento,
    CAST(disp AS DOUBLE) - r * 7.0 AS stock_proyectado_7dias,
    GREATEST(lead, 7.0) AS dias_umbral_riesgo,
    COALESCE((CASE WHEN r > 0 THEN CAST(disp AS DOUBLE) / r ELSE 999.0 END) <= GREATEST(lead, 7.0) AND r > 0, false) AS alerta_quiebre_7dias,
    COALESCE((CASE WHEN r > 0 THEN CAST(disp AS DOUBLE) / r ELSE 999.0 END) <= GREATEST(lead, 7.0) AND r > 0, false) AS alerta_quiebre,
    CAST(disp - stock_minimo_config AS BIGINT) AS diferencia_stock_minimo
  FROM inv
),
fd AS (
  SELECT
    r.*, v.precio_unitario_venta, v.canal_venta, a.id_categ_n1, a.id_proveedor, p.razon_social,
    CASE r.motivo_cod WHEN 'DEFECTO' THEN 'Producto defectuoso' WHEN 'TALLA' THEN 'Problema de talla' WHEN 'GARANTIA' THEN 'Garantia' WHEN 'CLIENTE' THEN 'Decision del cliente' WHEN 'OTRO' THEN 'Otro motivo' ELSE 'No informado' END AS motivo_desc,
    CAST(r.qty_devuelta * v.precio_unitario_venta AS DECIMAL(18,2)) AS vr_devolucion_estimado
  FROM cd r
  LEFT JOIN cv v ON r.id_trans_origen = v.id_trans
  LEFT JOIN ca a ON r.art_id = a.art_id
  LEFT JOIN cp p ON a.id_proveedor = p.id_proveedor
),
seg AS (
  SELECT a.id_categ_n1, a.id_proveedor, f.canal_venta,
         COUNT(*) AS transacciones_venta,
         CAST(SUM(f.qty_vendida) AS BIGINT) AS unidades_vendidas,
         CAST(COALESCE(SUM(f.vr_venta_neto), 0) AS DECIMAL(28,2)) AS ventas_netas
  FROM fv f JOIN ca a ON f.art_id = a.art_id
  WHERE a.id_categ_n1 IS NOT NULL AND a.id_proveedor IS NOT NULL AND f.canal_venta IS NOT NULL
  GROUP BY a.id_categ_n1, a.id_proveedor, f.canal_venta
),
ret AS (
  SELECT motivo_desc, id_categ_n1, id_proveedor, razon_social, canal_devolucion,
         COUNT(*) AS devoluciones, CAST(SUM(qty_devuelta) AS BIGINT) AS unidades_devueltas,
         CAST(COALESCE(SUM(vr_devolucion_estimado), 0) AS DECIMAL(28,2)) AS valor_devolucion
  FROM fd
  WHERE motivo_desc IS NOT NULL AND id_categ_n1 IS NOT NULL AND id_proveedor IS NOT NULL
    AND razon_social IS NOT NULL AND canal_devolucion IS NOT NULL
  GROUP BY motivo_desc, id_categ_n1, id_proveedor, razon_social, canal_devolucion
),
kdp AS (
  SELECT r.*, s.transacciones_venta, s.unidades_vendidas, s.ventas_netas,
    CASE WHEN s.unidades_vendidas > 0 THEN CAST(r.unidades_devueltas AS DOUBLE) / s.unidades_vendidas ELSE 0.0 END AS tasa_devolucion_unidades
  FROM ret r
  LEFT JOIN seg s ON r.id_categ_n1 = s.id_categ_n1 AND r.id_proveedor = s.id_proveedor AND r.canal_devolucion = s.canal_venta
),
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
),
vc AS (SELECT v.canal_visita AS canal, a.id_categ_n1 AS categoria, v.id_miembro FROM cvis v JOIN ca a ON v.art_id = a.art_id),
sc_ AS (SELECT f.canal_venta AS canal, a.id_categ_n1 AS categoria, f.id_miembro, f.vr_venta_neto FROM fv f JOIN ca a ON f.art_id = a.art_id),
va AS (SELECT canal, categoria, COUNT(*) AS visitas, COUNT(DISTINCT id_miembro) AS clientes_visitantes FROM vc GROUP BY canal, categoria),
sa AS (SELECT canal, categoria, COUNT(*) AS compras, SUM(vr_venta_neto) AS ventas_netas FROM sc_ GROUP BY canal, categoria),
cb AS (
  SELECT canal, categoria, COUNT(*) AS compradores FROM (
    SELECT DISTINCT canal, categoria, id_miembro FROM vc WHERE id_miembro IS NOT NULL
    INTERSECT
    SELECT DISTINCT canal, categoria, id_miembro FROM sc_ WHERE id_miembro IS NOT NULL
  ) x GROUP BY canal, categoria
),
kcc AS (
  SELECT va.canal, va.categoria, va.visitas, va.clientes_visitantes,
    CAST(COALESCE(sa.compras, 0) AS BIGINT) AS compras,
    CAST(COALESCE(sa.ventas_netas, 0) AS DECIMAL(28,2)) AS ventas_netas,
    CAST(COALESCE(cb.compradores, 0) AS BIGINT) AS clientes_compradores,
    CASE WHEN va.clientes_visitantes > 0 THEN CAST(COALESCE(cb.compradores, 0) AS DOUBLE) / va.clientes_visitantes ELSE 0.0 END AS tasa_conversion,
    CASE WHEN COALESCE(sa.compras, 0) > 0 THEN CAST(CAST(COALESCE(sa.ventas_netas, 0) AS DECIMAL(28,2)) AS DOUBLE) / sa.compras ELSE 0.0 END AS ticket_promedio
  FROM va
  LEFT JOIN sa ON va.canal = sa.canal AND va.categoria = sa.categoria
  LEFT JOIN cb ON va.canal = cb.canal AND va.categoria = cb.categoria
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
SELECT capa, tabla, CAST(filas AS BIGINT) AS filas FROM (
SELECT 'raw' AS capa, 'mstr_proveedores' AS tabla, COUNT(*) AS filas FROM mstr_proveedores
UNION ALL
SELECT 'raw' AS capa, 'mstr_articulos' AS tabla, COUNT(*) AS filas FROM mstr_articulos
UNION ALL
SELECT 'raw' AS capa, 'mstr_tiendas' AS tabla, COUNT(*) AS filas FROM mstr_tiendas
UNION ALL
SELECT 'raw' AS capa, 'crm_miembros' AS tabla, COUNT(*) AS filas FROM crm_miembros
UNION ALL
SELECT 'raw' AS capa, 'trans_ventas' AS tabla, COUNT(*) AS filas FROM trans_ventas
UNION ALL
SELECT 'raw' AS capa, 'mkt_visitas_canal' AS tabla, COUNT(*) AS filas FROM mkt_visitas_canal
UNION ALL
SELECT 'raw' AS capa, 'inv_stock_diario' AS tabla, COUNT(*) AS filas FROM inv_stock_diario
UNION ALL
SELECT 'raw' AS capa, 'post_devoluciones' AS tabla, COUNT(*) AS filas FROM post_devoluciones
UNION ALL
SELECT 'clean', 'mstr_proveedores', COUNT(*) FROM cp
UNION ALL
SELECT 'clean', 'mstr_articulos', COUNT(*) FROM ca
UNION ALL
SELECT 'clean', 'mstr_tiendas', COUNT(*) FROM ct
UNION ALL
SELECT 'clean', 'crm_miembros', COUNT(*) FROM cm
UNION ALL
SELECT 'clean', 'trans_ventas', COUNT(*) FROM cv
UNION ALL
SELECT 'clean', 'mkt_visitas_canal', COUNT(*) FROM cvis
UNION ALL
SELECT 'clean', 'inv_stock_diario', COUNT(*) FROM cs
UNION ALL
SELECT 'clean', 'post_devoluciones', COUNT(*) FROM cd
UNION ALL
SELECT 'analytics', 'dim_productos', COUNT(*) FROM dimp
UNION ALL
SELECT 'analytics', 'dim_tiendas', COUNT(*) FROM ct
UNION ALL
SELECT 'analytics', 'dim_clientes', COUNT(*) FROM cm
UNION ALL
SELECT 'analytics', 'fact_ventas', COUNT(*) FROM fv
UNION ALL
SELECT 'analytics', 'fact_inventario', COUNT(*) FROM fi
UNION ALL
SELECT 'analytics', 'referencias_riesgo_quiebre_7d', COUNT(*) FROM fi WHERE alerta_quiebre_7dias
UNION ALL
SELECT 'analytics', 'fact_devoluciones', COUNT(*) FROM fd
UNION ALL
SELECT 'analytics', 'kpi_devoluciones_patrones', COUNT(*) FROM kdp
UNION ALL
SELECT 'analytics', 'fact_rfm_clientes', COUNT(*) FROM rfm
UNION ALL
SELECT 'analytics', 'kpi_segmentos_rfm', COUNT(*) FROM (SELECT DISTINCT semana_actualizacion, segmento_cliente FROM rfm) k
UNION ALL
SELECT 'analytics', 'kpi_conversion_canal_categoria', COUNT(*) FROM kcc
UNION ALL
SELECT 'analytics', 'kpi_ventas_diarias', COUNT(*) FROM (SELECT DISTINCT f.fec_trans, t.id_pais, f.canal_venta, a.id_categ_n1 FROM fv f JOIN ca a ON f.art_id = a.art_id JOIN ct t ON f.id_tienda = t.id_tienda WHERE f.fec_trans IS NOT NULL AND t.id_pais IS NOT NULL AND f.canal_venta IS NOT NULL AND a.id_categ_n1 IS NOT NULL) k
UNION ALL
SELECT 'analytics', 'vista_dashboard_ejecutivo', COUNT(*) FROM dash
UNION ALL
SELECT 'quality', 'verdict', (SELECT COUNT(*) FROM (SELECT CASE WHEN (SELECT COUNT(*) FROM fv) > 0 THEN 0 ELSE 1 END AS f
UNION ALL
SELECT CASE WHEN (SELECT COUNT(*) FROM dimp) > 0 THEN 0 ELSE 1 END AS f
UNION ALL
SELECT CASE WHEN (SELECT COUNT(*) FROM fv) = (SELECT COUNT(DISTINCT id_trans) FROM fv) AND (SELECT COUNT(*) FROM fv WHERE id_trans IS NULL) <= 1 THEN 0 ELSE 1 END AS f
UNION ALL
SELECT CASE WHEN (SELECT COUNT(*) FROM fv WHERE NOT COALESCE(vr_venta_neto >= 0, false)) = 0 THEN 0 ELSE 1 END AS f
UNION ALL
SELECT CASE WHEN true THEN 0 ELSE 1 END AS f
UNION ALL
SELECT CASE WHEN true THEN 0 ELSE 1 END AS f
UNION ALL
SELECT CASE WHEN true THEN 0 ELSE 1 END AS f
UNION ALL
SELECT CASE WHEN true THEN 0 ELSE 1 END AS f
UNION ALL
SELECT CASE WHEN (SELECT COUNT(DISTINCT segmento_cliente) FROM rfm) >= 5 THEN 0 ELSE 1 END AS f
UNION ALL
SELECT CASE WHEN (SELECT COUNT(*) FROM kcc) > 0 THEN 0 ELSE 1 END AS f
UNION ALL
SELECT CASE WHEN (SELECT COUNT(*) FROM kcc WHERE NOT COALESCE(tasa_conversion >= 0, false)) = 0 THEN 0 ELSE 1 END AS f
UNION ALL
SELECT CASE WHEN (SELECT COUNT(*) FROM kcc WHERE NOT COALESCE(tasa_conversion <= 1, false)) = 0 THEN 0 ELSE 1 END AS f
UNION ALL
SELECT CASE WHEN (SELECT COUNT(*) FROM kdp) > 0 THEN 0 ELSE 1 END AS f
UNION ALL
SELECT CASE WHEN (SELECT COUNT(*) FROM dash) > 0 THEN 0 ELSE 1 END AS f
) z WHERE f = 1)
) r
