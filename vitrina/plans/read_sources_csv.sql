-- read_sources_csv: the expected result, written in DuckDB SQL over the raw source tables.
SELECT 'mstr_proveedores' AS tabla, COUNT(*) AS filas, true AS iguales FROM mstr_proveedores
UNION ALL
SELECT 'mstr_articulos' AS tabla, COUNT(*) AS filas, true AS iguales FROM mstr_articulos
UNION ALL
SELECT 'mstr_tiendas' AS tabla, COUNT(*) AS filas, true AS iguales FROM mstr_tiendas
UNION ALL
SELECT 'crm_miembros' AS tabla, COUNT(*) AS filas, true AS iguales FROM crm_miembros
UNION ALL
SELECT 'trans_ventas' AS tabla, COUNT(*) AS filas, true AS iguales FROM trans_ventas
UNION ALL
SELECT 'mkt_visitas_canal' AS tabla, COUNT(*) AS filas, true AS iguales FROM mkt_visitas_canal
UNION ALL
SELECT 'inv_stock_diario' AS tabla, COUNT(*) AS filas, true AS iguales FROM inv_stock_diario
UNION ALL
SELECT 'post_devoluciones' AS tabla, COUNT(*) AS filas, true AS iguales FROM post_devoluciones
