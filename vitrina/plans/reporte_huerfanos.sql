-- reporte_huerfanos: the expected result, written in DuckDB SQL over the raw source tables.
SELECT 'mstr_articulos' AS tabla, 'id_proveedor' AS columna, COUNT(*) AS filas, COUNT(*) - COUNT(id_proveedor) AS nulos, COUNT(*) FILTER (WHERE id_proveedor IS NOT NULL AND NOT EXISTS (SELECT 1 FROM mstr_proveedores r WHERE r.id_proveedor = x.id_proveedor)) AS huerfanas, COUNT(DISTINCT id_proveedor) FILTER (WHERE id_proveedor IS NOT NULL AND NOT EXISTS (SELECT 1 FROM mstr_proveedores r WHERE r.id_proveedor = x.id_proveedor)) AS claves_huerfanas FROM mstr_articulos x
UNION ALL
SELECT 'trans_ventas' AS tabla, 'id_miembro' AS columna, COUNT(*) AS filas, COUNT(*) - COUNT(id_miembro) AS nulos, COUNT(*) FILTER (WHERE id_miembro IS NOT NULL AND NOT EXISTS (SELECT 1 FROM crm_miembros r WHERE r.id_miembro = x.id_miembro)) AS huerfanas, COUNT(DISTINCT id_miembro) FILTER (WHERE id_miembro IS NOT NULL AND NOT EXISTS (SELECT 1 FROM crm_miembros r WHERE r.id_miembro = x.id_miembro)) AS claves_huerfanas FROM trans_ventas x
UNION ALL
SELECT 'trans_ventas' AS tabla, 'art_id' AS columna, COUNT(*) AS filas, COUNT(*) - COUNT(art_id) AS nulos, COUNT(*) FILTER (WHERE art_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM mstr_articulos r WHERE r.art_id = x.art_id)) AS huerfanas, COUNT(DISTINCT art_id) FILTER (WHERE art_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM mstr_articulos r WHERE r.art_id = x.art_id)) AS claves_huerfanas FROM trans_ventas x
UNION ALL
SELECT 'trans_ventas' AS tabla, 'id_tienda' AS columna, COUNT(*) AS filas, COUNT(*) - COUNT(id_tienda) AS nulos, COUNT(*) FILTER (WHERE id_tienda IS NOT NULL AND NOT EXISTS (SELECT 1 FROM mstr_tiendas r WHERE r.id_tienda = x.id_tienda)) AS huerfanas, COUNT(DISTINCT id_tienda) FILTER (WHERE id_tienda IS NOT NULL AND NOT EXISTS (SELECT 1 FROM mstr_tiendas r WHERE r.id_tienda = x.id_tienda)) AS claves_huerfanas FROM trans_ventas x
UNION ALL
SELECT 'mkt_visitas_canal' AS tabla, 'id_miembro' AS columna, COUNT(*) AS filas, COUNT(*) - COUNT(id_miembro) AS nulos, COUNT(*) FILTER (WHERE id_miembro IS NOT NULL AND NOT EXISTS (SELECT 1 FROM crm_miembros r WHERE r.id_miembro = x.id_miembro)) AS huerfanas, COUNT(DISTINCT id_miembro) FILTER (WHERE id_miembro IS NOT NULL AND NOT EXISTS (SELECT 1 FROM crm_miembros r WHERE r.id_miembro = x.id_miembro)) AS claves_huerfanas FROM mkt_visitas_canal x
UNION ALL
SELECT 'mkt_visitas_canal' AS tabla, 'art_id' AS columna, COUNT(*) AS filas, COUNT(*) - COUNT(art_id) AS nulos, COUNT(*) FILTER (WHERE art_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM mstr_articulos r WHERE r.art_id = x.art_id)) AS huerfanas, COUNT(DISTINCT art_id) FILTER (WHERE art_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM mstr_articulos r WHERE r.art_id = x.art_id)) AS claves_huerfanas FROM mkt_visitas_canal x
UNION ALL
SELECT 'mkt_visitas_canal' AS tabla, 'id_tienda' AS columna, COUNT(*) AS filas, COUNT(*) - COUNT(id_tienda) AS nulos, COUNT(*) FILTER (WHERE id_tienda IS NOT NULL AND NOT EXISTS (SELECT 1 FROM mstr_tiendas r WHERE r.id_tienda = x.id_tienda)) AS huerfanas, COUNT(DISTINCT id_tienda) FILTER (WHERE id_tienda IS NOT NULL AND NOT EXISTS (SELECT 1 FROM mstr_tiendas r WHERE r.id_tienda = x.id_tienda)) AS claves_huerfanas FROM mkt_visitas_canal x
UNION ALL
SELECT 'inv_stock_diario' AS tabla, 'art_id' AS columna, COUNT(*) AS filas, COUNT(*) - COUNT(art_id) AS nulos, COUNT(*) FILTER (WHERE art_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM mstr_articulos r WHERE r.art_id = x.art_id)) AS huerfanas, COUNT(DISTINCT art_id) FILTER (WHERE art_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM mstr_articulos r WHERE r.art_id = x.art_id)) AS claves_huerfanas FROM inv_stock_diario x
UNION ALL
SELECT 'inv_stock_diario' AS tabla, 'id_tienda' AS columna, COUNT(*) AS filas, COUNT(*) - COUNT(id_tienda) AS nulos, COUNT(*) FILTER (WHERE id_tienda IS NOT NULL AND NOT EXISTS (SELECT 1 FROM mstr_tiendas r WHERE r.id_tienda = x.id_tienda)) AS huerfanas, COUNT(DISTINCT id_tienda) FILTER (WHERE id_tienda IS NOT NULL AND NOT EXISTS (SELECT 1 FROM mstr_tiendas r WHERE r.id_tienda = x.id_tienda)) AS claves_huerfanas FROM inv_stock_diario x
UNION ALL
SELECT 'post_devoluciones' AS tabla, 'art_id' AS columna, COUNT(*) AS filas, COUNT(*) - COUNT(art_id) AS nulos, COUNT(*) FILTER (WHERE art_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM mstr_articulos r WHERE r.art_id = x.art_id)) AS huerfanas, COUNT(DISTINCT art_id) FILTER (WHERE art_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM mstr_articulos r WHERE r.art_id = x.art_id)) AS claves_huerfanas FROM post_devoluciones x
UNION ALL
SELECT 'post_devoluciones' AS tabla, 'id_tienda' AS columna, COUNT(*) AS filas, COUNT(*) - COUNT(id_tienda) AS nulos, COUNT(*) FILTER (WHERE id_tienda IS NOT NULL AND NOT EXISTS (SELECT 1 FROM mstr_tiendas r WHERE r.id_tienda = x.id_tienda)) AS huerfanas, COUNT(DISTINCT id_tienda) FILTER (WHERE id_tienda IS NOT NULL AND NOT EXISTS (SELECT 1 FROM mstr_tiendas r WHERE r.id_tienda = x.id_tienda)) AS claves_huerfanas FROM post_devoluciones x
UNION ALL
SELECT 'post_devoluciones' AS tabla, 'id_trans_origen' AS columna, COUNT(*) AS filas, COUNT(*) - COUNT(id_trans_origen) AS nulos, COUNT(*) FILTER (WHERE id_trans_origen IS NOT NULL AND NOT EXISTS (SELECT 1 FROM trans_ventas r WHERE r.id_trans = x.id_trans_origen)) AS huerfanas, COUNT(DISTINCT id_trans_origen) FILTER (WHERE id_trans_origen IS NOT NULL AND NOT EXISTS (SELECT 1 FROM trans_ventas r WHERE r.id_trans = x.id_trans_origen)) AS claves_huerfanas FROM post_devoluciones x
