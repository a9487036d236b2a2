-- reporte_claves_repetidas: the expected result, written in DuckDB SQL over the raw source tables.
SELECT 'mstr_proveedores' AS tabla, CAST(id_proveedor AS BIGINT) AS clave, CAST(SUM(n) AS BIGINT) AS filas, COUNT(*) AS versiones FROM (SELECT id_proveedor, razon_social, pais_origen, tiempo_repo_dias, calificacion_calidad, activo, COUNT(*) AS n FROM mstr_proveedores GROUP BY ALL) g GROUP BY id_proveedor HAVING SUM(n) > 1
UNION ALL
SELECT 'mstr_articulos' AS tabla, CAST(art_id AS BIGINT) AS clave, CAST(SUM(n) AS BIGINT) AS filas, COUNT(*) AS versiones FROM (SELECT art_id, cod_barra, desc_art, id_categ_n1, id_categ_n2, id_categ_n3, id_proveedor, precio_lista, peso_kg, unid_medida, activo, fec_alta, COUNT(*) AS n FROM mstr_articulos GROUP BY ALL) g GROUP BY art_id HAVING SUM(n) > 1
UNION ALL
SELECT 'mstr_tiendas' AS tabla, CAST(id_tienda AS BIGINT) AS clave, CAST(SUM(n) AS BIGINT) AS filas, COUNT(*) AS versiones FROM (SELECT id_tienda, nom_tienda, tipo_tienda, id_ciudad, id_pais, metros_cuadrados, activo, fec_apertura, COUNT(*) AS n FROM mstr_tiendas GROUP BY ALL) g GROUP BY id_tienda HAVING SUM(n) > 1
UNION ALL
SELECT 'crm_miembros' AS tabla, CAST(id_miembro AS BIGINT) AS clave, CAST(SUM(n) AS BIGINT) AS filas, COUNT(*) AS versiones FROM (SELECT id_miembro, fec_registro, id_ciudad, genero, rango_edad, canal_pref, activo, fec_ultima_compra, COUNT(*) AS n FROM crm_miembros GROUP BY ALL) g GROUP BY id_miembro HAVING SUM(n) > 1
UNION ALL
SELECT 'trans_ventas' AS tabla, CAST(id_trans AS BIGINT) AS clave, CAST(SUM(n) AS BIGINT) AS filas, COUNT(*) AS versiones FROM (SELECT id_trans, id_miembro, id_tienda, art_id, fec_trans, hra_trans, qty_vendida, precio_unitario_venta, descuento_aplicado, tipo_pago, canal_venta, COUNT(*) AS n FROM trans_ventas GROUP BY ALL) g GROUP BY id_trans HAVING SUM(n) > 1
UNION ALL
SELECT 'mkt_visitas_canal' AS tabla, CAST(id_visita AS BIGINT) AS clave, CAST(SUM(n) AS BIGINT) AS filas, COUNT(*) AS versiones FROM (SELECT id_visita, id_miembro, id_tienda, art_id, fec_visita, canal_visita, tipo_interaccion, COUNT(*) AS n FROM mkt_visitas_canal GROUP BY ALL) g GROUP BY id_visita HAVING SUM(n) > 1
UNION ALL
SELECT 'inv_stock_diario' AS tabla, CAST(id_snapshot AS BIGINT) AS clave, CAST(SUM(n) AS BIGINT) AS filas, COUNT(*) AS versiones FROM (SELECT id_snapshot, art_id, id_tienda, fec_snapshot, stock_fisico, stock_transito, stock_reservado, stock_minimo_config, stock_maximo_config, COUNT(*) AS n FROM inv_stock_diario GROUP BY ALL) g GROUP BY id_snapshot HAVING SUM(n) > 1
UNION ALL
SELECT 'post_devoluciones' AS tabla, CAST(id_devolucion AS BIGINT) AS clave, CAST(SUM(n) AS BIGINT) AS filas, COUNT(*) AS versiones FROM (SELECT id_devolucion, id_trans_origen, art_id, id_tienda, fec_devolucion, qty_devuelta, motivo_cod, canal_devolucion, estado_devolucion, vr_reembolso, COUNT(*) AS n FROM post_devoluciones GROUP BY ALL) g GROUP BY id_devolucion HAVING SUM(n) > 1
