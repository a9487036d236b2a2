-- cuarentena_fuentes: the expected result, written in DuckDB SQL over the raw source tables.
WITH
judged AS (
  SELECT 'trans_ventas' AS tabla, id_trans AS id, [
    CASE WHEN fec_trans IS NULL THEN 'FECHA' END,
    CASE WHEN id_miembro IS NOT NULL AND NOT EXISTS (SELECT 1 FROM crm_miembros m WHERE m.id_miembro = t.id_miembro) THEN 'MIEMBRO' END,
    CASE WHEN NOT EXISTS (SELECT 1 FROM mstr_articulos a WHERE a.art_id = t.art_id) THEN 'PRODUCTO' END,
    CASE WHEN NOT EXISTS (SELECT 1 FROM mstr_tiendas s WHERE s.id_tienda = t.id_tienda) THEN 'TIENDA' END,
    CASE WHEN COUNT(*) OVER (PARTITION BY id_trans) > 1 THEN 'VERSION' END
  ] AS motivos
  FROM (SELECT DISTINCT * FROM trans_ventas) t
  UNION ALL
  SELECT 'mkt_visitas_canal' AS tabla, id_visita AS id, [
    CASE WHEN fec_visita IS NULL THEN 'FECHA' END,
    CASE WHEN id_miembro IS NOT NULL AND NOT EXISTS (SELECT 1 FROM crm_miembros m WHERE m.id_miembro = t.id_miembro) THEN 'MIEMBRO' END,
    CASE WHEN NOT EXISTS (SELECT 1 FROM mstr_articulos a WHERE a.art_id = t.art_id) THEN 'PRODUCTO' END,
    CASE WHEN NOT EXISTS (SELECT 1 FROM mstr_tiendas s WHERE s.id_tienda = t.id_tienda) THEN 'TIENDA' END,
    CASE WHEN COUNT(*) OVER (PARTITION BY id_visita) > 1 THEN 'VERSION' END
  ] AS motivos
  FROM (SELECT DISTINCT * FROM mkt_visitas_canal) t
  UNION ALL
  SELECT 'inv_stock_diario' AS tabla, id_snapshot AS id, [
    CASE WHEN fec_snapshot IS NULL THEN 'FECHA' END,
    CASE WHEN NOT EXISTS (SELECT 1 FROM mstr_articulos a WHERE a.art_id = t.art_id) THEN 'PRODUCTO' END,
    CASE WHEN NOT EXISTS (SELECT 1 FROM mstr_tiendas s WHERE s.id_tienda = t.id_tienda) THEN 'TIENDA' END,
    CASE WHEN COUNT(*) OVER (PARTITION BY id_snapshot) > 1 THEN 'VERSION' END
  ] AS motivos
  FROM (SELECT DISTINCT * FROM inv_stock_diario) t
  UNION ALL
  SELECT 'post_devoluciones' AS tabla, id_devolucion AS id, [
    CASE WHEN fec_devolucion IS NULL THEN 'FECHA' END,
    CASE WHEN NOT EXISTS (SELECT 1 FROM mstr_articulos a WHERE a.art_id = t.art_id) THEN 'PRODUCTO' END,
    CASE WHEN NOT EXISTS (SELECT 1 FROM mstr_tiendas s WHERE s.id_tienda = t.id_tienda) THEN 'TIENDA' END,
    CASE WHEN NOT EXISTS (SELECT 1 FROM trans_ventas v WHERE v.id_trans = t.id_trans_origen) THEN 'VENTA' END,
    CASE WHEN COUNT(*) OVER (PARTITION BY id_devolucion) > 1 THEN 'VERSION' END
  ] AS motivos
  FROM (SELECT DISTINCT * FROM post_devoluciones) t
),
found AS (SELECT tabla, id, LIST_FILTER(motivos, lambda x: x IS NOT NULL) AS motivos FROM judged)
SELECT * FROM found WHERE LEN(motivos) > 0
