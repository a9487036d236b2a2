-- perfil_columnas: the expected result, written in DuckDB SQL over the raw source tables.
SELECT 'mstr_proveedores' AS tabla, 'id_proveedor' AS columna, COUNT(*) AS filas, COUNT(*) - COUNT(id_proveedor) AS nulos, COUNT(DISTINCT id_proveedor) AS distintos, COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT id_proveedor, razon_social, pais_origen, tiempo_repo_dias, calificacion_calidad, activo FROM mstr_proveedores) z) AS filas_repetidas FROM mstr_proveedores
UNION ALL
SELECT 'mstr_proveedores' AS tabla, 'razon_social' AS columna, COUNT(*) AS filas, COUNT(*) - COUNT(razon_social) AS nulos, COUNT(DISTINCT razon_social) AS distintos, COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT id_proveedor, razon_social, pais_origen, tiempo_repo_dias, calificacion_calidad, activo FROM mstr_proveedores) z) AS filas_repetidas FROM mstr_proveedores
UNION ALL
SELECT 'mstr_proveedores' AS tabla, 'pais_origen' AS columna, COUNT(*) AS filas, COUNT(*) - COUNT(pais_origen) AS nulos, COUNT(DISTINCT pais_origen) AS distintos, COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT id_proveedor, razon_social, pais_origen, tiempo_repo_dias, calificacion_calidad, activo FROM mstr_proveedores) z) AS filas_repetidas FROM mstr_proveedores
UNION ALL
SELECT 'mstr_proveedores' AS tabla, 'tiempo_repo_dias' AS columna, COUNT(*) AS filas, COUNT(*) - COUNT(tiempo_repo_dias) AS nulos, COUNT(DISTINCT tiempo_repo_dias) AS distintos, COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT id_proveedor, razon_social, pais_origen, tiempo_repo_dias, calificacion_calidad, activo FROM mstr_proveedores) z) AS filas_repetidas FROM mstr_proveedores
UNION ALL
SELECT 'mstr_proveedores' AS tabla, 'calificacion_calidad' AS columna, COUNT(*) AS filas, COUNT(*) - COUNT(calificacion_calidad) AS nulos, COUNT(DISTINCT calificacion_calidad) AS distintos, COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT id_proveedor, razon_social, pais_origen, tiempo_repo_dias, calificacion_calidad, activo FROM mstr_proveedores) z) AS filas_repetidas FROM mstr_proveedores
UNION ALL
SELECT 'mstr_proveedores' AS tabla, 'activo' AS columna, COUNT(*) AS filas, COUNT(*) - COUNT(activo) AS nulos, COUNT(DISTINCT activo) AS distintos, COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT id_proveedor, razon_social, pais_origen, tiempo_repo_dias, calificacion_calidad, activo FROM mstr_proveedores) z) AS filas_repetidas FROM mstr_proveedores
UNION ALL
SELECT 'mstr_articulos' AS tabla, 'art_id' AS columna, COUNT(*) AS filas, COUNT(*) - COUNT(art_id) AS nulos, COUNT(DISTINCT art_id) AS distintos, COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT art_id, cod_barra, desc_art, id_categ_n1, id_categ_n2, id_categ_n3, id_proveedor, precio_lista, peso_kg, unid_medida, activo, fec_alta FROM mstr_articulos) z) AS filas_repetidas FROM mstr_articulos
UNION ALL
SELECT 'mstr_articulos' AS tabla, 'cod_barra' AS columna, COUNT(*) AS filas, COUNT(*) - COUNT(cod_barra) AS nulos, COUNT(DISTINCT cod_barra) AS distintos, COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT art_id, cod_barra, desc_art, id_categ_n1, id_categ_n2, id_categ_n3, id_proveedor, precio_lista, peso_kg, unid_medida, activo, fec_alta FROM mstr_articulos) z) AS filas_repetidas FROM mstr_articulos
UNION ALL
SELECT 'mstr_articulos' AS tabla, 'desc_art' AS columna, COUNT(*) AS filas, COUNT(*) - COUNT(desc_art) AS nulos, COUNT(DISTINCT desc_art) AS distintos, COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT art_id, cod_barra, desc_art, id_categ_n1, id_categ_n2, id_categ_n3, id_proveedor, precio_lista, peso_kg, unid_medida, activo, fec_alta FROM mstr_articulos) z) AS filas_repetidas FROM mstr_articulos
UNION ALL
SELECT 'mstr_articulos' AS tabla, 'id_categ_n1' AS columna, COUNT(*) AS filas, COUNT(*) - COUNT(id_categ_n1) AS nulos, COUNT(DISTINCT id_categ_n1) AS distintos, COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT art_id, cod_barra, desc_art, id_categ_n1, id_categ_n2, id_categ_n3, id_proveedor, precio_lista, peso_kg, unid_medida, activo, fec_alta FROM mstr_articulos) z) AS filas_repetidas FROM mstr_articulos
UNION ALL
SELECT 'mstr_articulos' AS tabla, 'id_categ_n2' AS columna, COUNT(*) AS filas, COUNT(*) - COUNT(id_categ_n2) AS nulos, COUNT(DISTINCT id_categ_n2) AS distintos, COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT art_id, cod_barra, desc_art, id_categ_n1, id_categ_n2, id_categ_n3, id_proveedor, precio_lista, peso_kg, unid_medida, activo, fec_alta FROM mstr_articulos) z) AS filas_repetidas FROM mstr_articulos
UNION ALL
SELECT 'mstr_articulos' AS tabla, 'id_categ_n3' AS columna, COUNT(*) AS filas, COUNT(*) - COUNT(id_categ_n3) AS nulos, COUNT(DISTINCT id_categ_n3) AS distintos, COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT art_id, cod_barra, desc_art, id_categ_n1, id_categ_n2, id_categ_n3, id_proveedor, precio_lista, peso_kg, unid_medida, activo, fec_alta FROM mstr_articulos) z) AS filas_repetidas FROM mstr_articulos
UNION ALL
SELECT 'mstr_articulos' AS tabla, 'id_proveedor' AS columna, COUNT(*) AS filas, COUNT(*) - COUNT(id_proveedor) AS nulos, COUNT(DISTINCT id_proveedor) AS distintos, COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT art_id, cod_barra, desc_art, id_categ_n1, id_categ_n2, id_categ_n3, id_proveedor, precio_lista, peso_kg, unid_medida, activo, fec_alta FROM mstr_articulos) z) AS filas_repetidas FROM mstr_articulos
UNION ALL
SELECT 'mstr_articulos' AS tabla, 'precio_lista' AS columna, COUNT(*) AS filas, COUNT(*) - COUNT(precio_lista) AS nulos, COUNT(DISTINCT precio_lista) AS distintos, COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT art_id, cod_barra, desc_art, id_categ_n1, id_categ_n2, id_categ_n3, id_proveedor, precio_lista, peso_kg, unid_medida, activo, fec_alta FROM mstr_articulos) z) AS filas_repetidas FROM mstr_articulos
UNION ALL
SELECT 'mstr_articulos' AS tabla, 'peso_kg' AS columna, COUNT(*) AS filas, COUNT(*) - COUNT(peso_kg) AS nulos, COUNT(DISTINCT peso_kg) AS distintos, COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT art_id, cod_barra, desc_art, id_categ_n1, id_categ_n2, id_categ_n3, id_proveedor, precio_lista, peso_kg, unid_medida, activo, fec_alta FROM mstr_articulos) z) AS filas_repetidas FROM mstr_articulos
UNION ALL
SELECT 'mstr_articulos' AS tabla, 'unid_medida' AS columna, COUNT(*) AS filas, COUNT(*) - COUNT(unid_medida) AS nulos, COUNT(DISTINCT unid_medida) AS distintos, COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT art_id, cod_barra, desc_art, id_categ_n1, id_categ_n2, id_categ_n3, id_proveedor, precio_lista, peso_kg, unid_medida, activo, fec_alta FROM mstr_articulos) z) AS filas_repetidas FROM mstr_articulos
UNION ALL
SELECT 'mstr_articulos' AS tabla, 'activo' AS columna, COUNT(*) AS filas, COUNT(*) - COUNT(activo) AS nulos, COUNT(DISTINCT activo) AS distintos, COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT art_id, cod_barra, desc_art, id_categ_n1, id_categ_n2, id_categ_n3, id_proveedor, precio_lista, peso_kg, unid_medida, activo, fec_alta FROM mstr_articulos) z) AS filas_repetidas FROM mstr_articulos
UNION ALL
SELECT 'mstr_articulos' AS tabla, 'fec_alta' AS columna, COUNT(*) AS filas, COUNT(*) - COUNT(fec_alta) AS nulos, COUNT(DISTINCT fec_alta) AS distintos, COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT art_id, cod_barra, desc_art, id_categ_n1, id_categ_n2, id_categ_n3, id_proveedor, precio_lista, peso_kg, unid_medida, activo, fec_alta FROM mstr_articulos) z) AS filas_repetidas FROM mstr_articulos
UNION ALL
SELECT 'mstr_tiendas' AS tabla, 'id_tienda' AS columna, COUNT(*) AS filas, COUNT(*) - COUNT(id_tienda) AS nulos, COUNT(DISTINCT id_tienda) AS distintos, COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT id_tienda, nom_tienda, tipo_tienda, id_ciudad, id_pais, metros_cuadrados, activo, fec_apertura FROM mstr_tiendas) z) AS filas_repetidas FROM mstr_tiendas
UNION ALL
SELECT 'mstr_tiendas' AS tabla, 'nom_tienda' AS columna, COUNT(*) AS filas, COUNT(*) - COUNT(nom_tienda) AS nulos, COUNT(DISTINCT nom_tienda) AS distintos, COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT id_tienda, nom_tienda, tipo_tienda, id_ciudad, id_pais, metros_cuadrados, activo, fec_apertura FROM mstr_tiendas) z) AS filas_repetidas FROM mstr_tiendas
UNION ALL
SELECT 'mstr_tiendas' AS tabla, 'tipo_tienda' AS columna, COUNT(*) AS filas, COUNT(*) - COUNT(tipo_tienda) AS nulos, COUNT(DISTINCT tipo_tienda) AS distintos, COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT id_tienda, nom_tienda, tipo_tienda, id_ciudad, id_pais, metros_cuadrados, activo, fec_apertura FROM mstr_tiendas) z) AS filas_repetidas FROM mstr_tiendas
UNION ALL
SELECT 'mstr_tiendas' AS tabla, 'id_ciudad' AS columna, COUNT(*) AS filas, COUNT(*) - COUNT(id_ciudad) AS nulos, COUNT(DISTINCT id_ciudad) AS distintos, COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT id_tienda, nom_tienda, tipo_tienda, id_ciudad, id_pais, metros_cuadrados, activo, fec_apertura FROM mstr_tiendas) z) AS filas_repetidas FROM mstr_tiendas
UNION ALL
SELECT 'mstr_tiendas' AS tabla, 'id_pais' AS columna, COUNT(*) AS filas, COUNT(*) - COUNT(id_pais) AS nulos, COUNT(DISTINCT id_pais) AS distintos, COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT id_tienda, nom_tienda, tipo_tienda, id_ciudad, id_pais, metros_cuadrados, activo, fec_apertura FROM mstr_tiendas) z) AS filas_repetidas FROM mstr_tiendas
UNION ALL
SELECT 'mstr_tiendas' AS tabla, 'metros_cuadrados' AS columna, COUNT(*) AS filas, COUNT(*) - COUNT(metros_cuadrados) AS nulos, COUNT(DISTINCT metros_cuadrados) AS distintos, COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT id_tienda, nom_tienda, tipo_tienda, id_ciudad, id_pais, metros_cuadrados, activo, fec_apertura FROM mstr_tiendas) z) AS filas_repetidas FROM mstr_tiendas
UNION ALL
SELECT 'mstr_tiendas' AS tabla, 'activo' AS columna, COUNT(*) AS filas, COUNT(*) - COUNT(activo) AS nulos, COUNT(DISTINCT activo) AS distintos, COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT id_tienda, nom_tienda, tipo_tienda, id_ciudad, id_pais, metros_cuadrados, activo, fec_apertura FROM mstr_tiendas) z) AS filas_repetidas FROM mstr_tiendas
UNION ALL
SELECT 'mstr_tiendas' AS tabla, 'fec_apertura' AS columna, COUNT(*) AS filas, COUNT(*) - COUNT(fec_apertura) AS nulos, COUNT(DISTINCT fec_apertura) AS distintos, COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT id_tienda, nom_tienda, tipo_tienda, id_ciudad, id_pais, metros_cuadrados, activo, fec_apertura FROM mstr_tiendas) z) AS filas_repetidas FROM mstr_tiendas
UNION ALL
SELECT 'crm_miembros' AS tabla, 'id_miembro' AS columna, COUNT(*) AS filas, COUNT(*) - COUNT(id_miembro) AS nulos, COUNT(DISTINCT id_miembro) AS distintos, COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT id_miembro, fec_registro, id_ciudad, genero, rango_edad, canal_pref, activo, fec_ultima_compra FROM crm_miembros) z) AS filas_repetidas FROM crm_miembros
UNION ALL
SELECT 'crm_miembros' AS tabla, 'fec_registro' AS columna, COUNT(*) AS filas, COUNT(*) - COUNT(fec_registro) AS nulos, COUNT(DISTINCT fec_registro) AS distintos, COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT id_miembro, fec_registro, id_ciudad, genero, rango_edad, canal_pref, activo, fec_ultima_compra FROM crm_miembros) z) AS filas_repetidas FROM crm_miembros
UNION ALL
SELECT 'crm_miembros' AS tabla, 'id_ciudad' AS columna, COUNT(*) AS filas, COUNT(*) - COUNT(id_ciudad) AS nulos, COUNT(DISTINCT id_ciudad) AS distintos, COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT id_miembro, fec_registro, id_ciudad, genero, rango_edad, canal_pref, activo, fec_ultima_compra FROM crm_miembros) z) AS filas_repetidas FROM crm_miembros
UNION ALL
SELECT 'crm_miembros' AS tabla, 'genero' AS columna, COUNT(*) AS filas, COUNT(*) - COUNT(genero) AS nulos, COUNT(DISTINCT genero) AS distintos, COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT id_miembro, fec_registro, id_ciudad, genero, rango_edad, canal_pref, activo, fec_ultima_compra FROM crm_miembros) z) AS filas_repetidas FROM crm_miembros
UNION ALL
SELECT 'crm_miembros' AS tabla, 'rango_edad' AS columna, COUNT(*) AS filas, COUNT(*) - COUNT(rango_edad) AS nulos, COUNT(DISTINCT rango_edad) AS distintos, COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT id_miembro, fec_registro, id_ciudad, genero, rango_edad, canal_pref, activo, fec_ultima_compra FROM crm_miembros) z) AS filas_repetidas FROM crm_miembros
UNION ALL
SELECT 'crm_miembros' AS tabla, 'canal_pref' AS columna, COUNT(*) AS filas, COUNT(*) - COUNT(canal_pref) AS nulos, COUNT(DISTINCT canal_pref) AS distintos, COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT id_miembro, fec_registro, id_ciudad, genero, rango_edad, canal_pref, activo, fec_ultima_compra FROM crm_miembros) z) AS filas_repetidas FROM crm_miembros
UNION ALL
SELECT 'crm_miembros' AS tabla, 'activo' AS columna, COUNT(*) AS filas, COUNT(*) - COUNT(activo) AS nulos, COUNT(DISTINCT activo) AS distintos, COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT id_miembro, fec_registro, id_ciudad, genero, rango_edad, canal_pref, activo, fec_ultima_compra FROM crm_miembros) z) AS filas_repetidas FROM crm_miembros
UNION ALL
SELECT 'crm_miembros' AS tabla, 'fec_ultima_compra' AS columna, COUNT(*) AS filas, COUNT(*) - COUNT(fec_ultima_compra) AS nulos, COUNT(DISTINCT fec_ultima_compra) AS distintos, COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT id_miembro, fec_registro, id_ciudad, genero, rango_edad, canal_pref, activo, fec_ultima_compra FROM crm_miembros) z) AS filas_repetidas FROM crm_miembros
UNION ALL
SELECT 'trans_ventas' AS tabla, 'id_trans' AS columna, COUNT(*) AS filas, COUNT(*) - COUNT(id_trans) AS nulos, COUNT(DISTINCT id_trans) AS distintos, COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT id_trans, id_miembro, id_tienda, art_id, fec_trans, hra_trans, qty_vendida, precio_unitario_venta, descuento_aplicado, tipo_pago, canal_venta FROM trans_ventas) z) AS filas_repetidas FROM trans_ventas
UNION ALL
SELECT 'trans_ventas' AS tabla, 'id_miembro' AS columna, COUNT(*) AS filas, COUNT(*) - COUNT(id_miembro) AS nulos, COUNT(DISTINCT id_miembro) AS distintos, COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT id_trans, id_miembro, id_tienda, art_id, fec_trans, hra_trans, qty_vendida, precio_unitario_venta, descuento_aplicado, tipo_pago, canal_venta FROM trans_ventas) z) AS filas_repetidas FROM trans_ventas
UNION ALL
SELECT 'trans_ventas' AS tabla, 'id_tienda' AS columna, COUNT(*) AS filas, COUNT(*) - COUNT(id_tienda) AS nulos, COUNT(DISTINCT id_tienda) AS distintos, COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT id_trans, id_miembro, id_tienda, art_id, fec_trans, hra_trans, qty_vendida, precio_unitario_venta, descuento_aplicado, tipo_pago, canal_venta FROM trans_ventas) z) AS filas_repetidas FROM trans_ventas
UNION ALL
SELECT 'trans_ventas' AS tabla, 'art_id' AS columna, COUNT(*) AS filas, COUNT(*) - COUNT(art_id) AS nulos, COUNT(DISTINCT art_id) AS distintos, COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT id_trans, id_miembro, id_tienda, art_id, fec_trans, hra_trans, qty_vendida, precio_unitario_venta, descuento_aplicado, tipo_pago, canal_venta FROM trans_ventas) z) AS filas_repetidas FROM trans_ventas
UNION ALL
SELECT 'trans_ventas' AS tabla, 'fec_trans' AS columna, COUNT(*) AS filas, COUNT(*) - COUNT(fec_trans) AS nulos, COUNT(DISTINCT fec_trans) AS distintos, COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT id_trans, id_miembro, id_tienda, art_id, fec_trans, hra_trans, qty_vendida, precio_unitario_venta, descuento_aplicado, tipo_pago, canal_venta FROM trans_ventas) z) AS filas_repetidas FROM trans_ventas
UNION ALL
SELECT 'trans_ventas' AS tabla, 'hra_trans' AS columna, COUNT(*) AS filas, COUNT(*) - COUNT(hra_trans) AS nulos, COUNT(DISTINCT hra_trans) AS distintos, COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT id_trans, id_miembro, id_tienda, art_id, fec_trans, hra_trans, qty_vendida, precio_unitario_venta, descuento_aplicado, tipo_pago, canal_venta FROM trans_ventas) z) AS filas_repetidas FROM trans_ventas
UNION ALL
SELECT 'trans_ventas' AS tabla, 'qty_vendida' AS columna, COUNT(*) AS filas, COUNT(*) - COUNT(qty_vendida) AS nulos, COUNT(DISTINCT qty_vendida) AS distintos, COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT id_trans, id_miembro, id_tienda, art_id, fec_trans, hra_trans, qty_vendida, precio_unitario_venta, descuento_aplicado, tipo_pago, canal_venta FROM trans_ventas) z) AS filas_repetidas FROM trans_ventas
UNION ALL
SELECT 'trans_ventas' AS tabla, 'precio_unitario_venta' AS columna, COUNT(*) AS filas, COUNT(*) - COUNT(precio_unitario_venta) AS nulos, COUNT(DISTINCT precio_unitario_venta) AS distintos, COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT id_trans, id_miembro, id_tienda, art_id, fec_trans, hra_trans, qty_vendida, precio_unitario_venta, descuento_aplicado, tipo_pago, canal_venta FROM trans_ventas) z) AS filas_repetidas FROM trans_ventas
UNION ALL
SELECT 'trans_ventas' AS tabla, 'descuento_aplicado' AS columna, COUNT(*) AS filas, COUNT(*) - COUNT(descuento_aplicado) AS nulos, COUNT(DISTINCT descuento_aplicado) AS distintos, COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT id_trans, id_miembro, id_tienda, art_id, fec_trans, hra_trans, qty_vendida, precio_unitario_venta, descuento_aplicado, tipo_pago, canal_venta FROM trans_ventas) z) AS filas_repetidas FROM trans_ventas
UNION ALL
SELECT 'trans_ventas' AS tabla, 'tipo_pago' AS columna, COUNT(*) AS filas, COUNT(*) - COUNT(tipo_pago) AS nulos, COUNT(DISTINCT tipo_pago) AS distintos, COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT id_trans, id_miembro, id_tienda, art_id, fec_trans, hra_trans, qty_vendida, precio_unitario_venta, descuento_aplicado, tipo_pago, canal_venta FROM trans_ventas) z) AS filas_repetidas FROM trans_ventas
UNION ALL
SELECT 'trans_ventas' AS tabla, 'canal_venta' AS columna, COUNT(*) AS filas, COUNT(*) - COUNT(canal_venta) AS nulos, COUNT(DISTINCT canal_venta) AS distintos, COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT id_trans, id_miembro, id_tienda, art_id, fec_trans, hra_trans, qty_vendida, precio_unitario_venta, descuento_aplicado, tipo_pago, canal_venta FROM trans_ventas) z) AS filas_repetidas FROM trans_ventas
UNION ALL
SELECT 'mkt_visitas_canal' AS tabla, 'id_visita' AS columna, COUNT(*) AS filas, COUNT(*) - COUNT(id_visita) AS nulos, COUNT(DISTINCT id_visita) AS distintos, COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT id_visita, id_miembro, id_tienda, art_id, fec_visita, canal_visita, tipo_interaccion FROM mkt_visitas_canal) z) AS filas_repetidas FROM mkt_visitas_canal
UNION ALL
SELECT 'mkt_visitas_canal' AS tabla, 'id_miembro' AS columna, COUNT(*) AS filas, COUNT(*) - COUNT(id_miembro) AS nulos, COUNT(DISTINCT id_miembro) AS distintos, COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT id_visita, id_miembro, id_tienda, art_id, fec_visita, canal_visita, tipo_interaccion FROM mkt_visitas_canal) z) AS filas_repetidas FROM mkt_visitas_canal
UNION ALL
SELECT 'mkt_visitas_canal' AS tabla, 'id_tienda' AS columna, COUNT(*) AS filas, COUNT(*) - COUNT(id_tienda) AS nulos, COUNT(DISTINCT id_tienda) AS distintos, COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT id_visita, id_miembro, id_tienda, art_id, fec_visita, canal_visita, tipo_interaccion FROM mkt_visitas_canal) z) AS filas_repetidas FROM mkt_visitas_canal
UNION ALL
SELECT 'mkt_visitas_canal' AS tabla, 'art_id' AS columna, COUNT(*) AS filas, COUNT(*) - COUNT(art_id) AS nulos, COUNT(DISTINCT art_id) AS distintos, COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT id_visita, id_miembro, id_tienda, art_id, fec_visita, canal_visita, tipo_interaccion FROM mkt_visitas_canal) z) AS filas_repetidas FROM mkt_visitas_canal
UNION ALL
SELECT 'mkt_visitas_canal' AS tabla, 'fec_visita' AS columna, COUNT(*) AS filas, COUNT(*) - COUNT(fec_visita) AS nulos, COUNT(DISTINCT fec_visita) AS distintos, COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT id_visita, id_miembro, id_tienda, art_id, fec_visita, canal_visita, tipo_interaccion FROM mkt_visitas_canal) z) AS filas_repetidas FROM mkt_visitas_canal
UNION ALL
SELECT 'mkt_visitas_canal' AS tabla, 'canal_visita' AS columna, COUNT(*) AS filas, COUNT(*) - COUNT(canal_visita) AS nulos, COUNT(DISTINCT canal_visita) AS distintos, COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT id_visita, id_miembro, id_tienda, art_id, fec_visita, canal_visita, tipo_interaccion FROM mkt_visitas_canal) z) AS filas_repetidas FROM mkt_visitas_canal
UNION ALL
SELECT 'mkt_visitas_canal' AS tabla, 'tipo_interaccion' AS columna, COUNT(*) AS filas, COUNT(*) - COUNT(tipo_interaccion) AS nulos, COUNT(DISTINCT tipo_interaccion) AS distintos, COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT id_visita, id_miembro, id_tienda, art_id, fec_visita, canal_visita, tipo_interaccion FROM mkt_visitas_canal) z) AS filas_repetidas FROM mkt_visitas_canal
UNION ALL
SELECT 'inv_stock_diario' AS tabla, 'id_snapshot' AS columna, COUNT(*) AS filas, COUNT(*) - COUNT(id_snapshot) AS nulos, COUNT(DISTINCT id_snapshot) AS distintos, COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT id_snapshot, art_id, id_tienda, fec_snapshot, stock_fisico, stock_transito, stock_reservado, stock_minimo_config, stock_maximo_config FROM inv_stock_diario) z) AS filas_repetidas FROM inv_stock_diario
UNION ALL
SELECT 'inv_stock_diario' AS tabla, 'art_id' AS columna, COUNT(*) AS filas, COUNT(*) - COUNT(art_id) AS nulos, COUNT(DISTINCT art_id) AS distintos, COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT id_snapshot, art_id, id_tienda, fec_snapshot, stock_fisico, stock_transito, stock_reservado, stock_minimo_config, stock_maximo_config FROM inv_stock_diario) z) AS filas_repetidas FROM inv_stock_diario
UNION ALL
SELECT 'inv_stock_diario' AS tabla, 'id_tienda' AS columna, COUNT(*) AS filas, COUNT(*) - COUNT(id_tienda) AS nulos, COUNT(DISTINCT id_tienda) AS distintos, COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT id_snapshot, art_id, id_tienda, fec_snapshot, stock_fisico, stock_transito, stock_reservado, stock_minimo_config, stock_maximo_config FROM inv_stock_diario) z) AS filas_repetidas FROM inv_stock_diario
UNION ALL
SELECT 'inv_stock_diario' AS tabla, 'fec_snapshot' AS columna, COUNT(*) AS filas, COUNT(*) - COUNT(fec_snapshot) AS nulos, COUNT(DISTINCT fec_snapshot) AS distintos, COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT id_snapshot, art_id, id_tienda, fec_snapshot, stock_fisico, stock_transito, stock_reservado, stock_minimo_config, stock_maximo_config FROM inv_stock_diario) z) AS filas_repetidas FROM inv_stock_diario
UNION ALL
SELECT 'inv_stock_diario' AS tabla, 'stock_fisico' AS columna, COUNT(*) AS filas, COUNT(*) - COUNT(stock_fisico) AS nulos, COUNT(DISTINCT stock_fisico) AS distintos, COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT id_snapshot, art_id, id_tienda, fec_snapshot, stock_fisico, stock_transito, stock_reservado, stock_minimo_config, stock_maximo_config FROM inv_stock_diario) z) AS filas_repetidas FROM inv_stock_diario
UNION ALL
SELECT 'inv_stock_diario' AS tabla, 'stock_transito' AS columna, COUNT(*) AS filas, COUNT(*) - COUNT(stock_transito) AS nulos, COUNT(DISTINCT stock_transito) AS distintos, COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT id_snapshot, art_id, id_tienda, fec_snapshot, stock_fisico, stock_transito, stock_reservado, stock_minimo_config, stock_maximo_config FROM inv_stock_diario) z) AS filas_repetidas FROM inv_stock_diario
UNION ALL
SELECT 'inv_stock_diario' AS tabla, 'stock_reservado' AS columna, COUNT(*) AS filas, COUNT(*) - COUNT(stock_reservado) AS nulos, COUNT(DISTINCT stock_reservado) AS distintos, COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT id_snapshot, art_id, id_tienda, fec_snapshot, stock_fisico, stock_transito, stock_reservado, stock_minimo_config, stock_maximo_config FROM inv_stock_diario) z) AS filas_repetidas FROM inv_stock_diario
UNION ALL
SELECT 'inv_stock_diario' AS tabla, 'stock_minimo_config' AS columna, COUNT(*) AS filas, COUNT(*) - COUNT(stock_minimo_config) AS nulos, COUNT(DISTINCT stock_minimo_config) AS distintos, COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT id_snapshot, art_id, id_tienda, fec_snapshot, stock_fisico, stock_transito, stock_reservado, stock_minimo_config, stock_maximo_config FROM inv_stock_diario) z) AS filas_repetidas FROM inv_stock_diario
UNION ALL
SELECT 'inv_stock_diario' AS tabla, 'stock_maximo_config' AS columna, COUNT(*) AS filas, COUNT(*) - COUNT(stock_maximo_config) AS nulos, COUNT(DISTINCT stock_maximo_config) AS distintos, COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT id_snapshot, art_id, id_tienda, fec_snapshot, stock_fisico, stock_transito, stock_reservado, stock_minimo_config, stock_maximo_config FROM inv_stock_diario) z) AS filas_repetidas FROM inv_stock_diario
UNION ALL
SELECT 'post_devoluciones' AS tabla, 'id_devolucion' AS columna, COUNT(*) AS filas, COUNT(*) - COUNT(id_devolucion) AS nulos, COUNT(DISTINCT id_devolucion) AS distintos, COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT id_devolucion, id_trans_origen, art_id, id_tienda, fec_devolucion, qty_devuelta, motivo_cod, canal_devolucion, estado_devolucion, vr_reembolso FROM post_devoluciones) z) AS filas_repetidas FROM post_devoluciones
UNION ALL
SELECT 'post_devoluciones' AS tabla, 'id_trans_origen' AS columna, COUNT(*) AS filas, COUNT(*) - COUNT(id_trans_origen) AS nulos, COUNT(DISTINCT id_trans_origen) AS distintos, COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT id_devolucion, id_trans_origen, art_id, id_tienda, fec_devolucion, qty_devuelta, motivo_cod, canal_devolucion, estado_devolucion, vr_reembolso FROM post_devoluciones) z) AS filas_repetidas FROM post_devoluciones
UNION ALL
SELECT 'post_devoluciones' AS tabla, 'art_id' AS columna, COUNT(*) AS filas, COUNT(*) - COUNT(art_id) AS nulos, COUNT(DISTINCT art_id) AS distintos, COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT id_devolucion, id_trans_origen, art_id, id_tienda, fec_devolucion, qty_devuelta, motivo_cod, canal_devolucion, estado_devolucion, vr_reembolso FROM post_devoluciones) z) AS filas_repetidas FROM post_devoluciones
UNION ALL
SELECT 'post_devoluciones' AS tabla, 'id_tienda' AS columna, COUNT(*) AS filas, COUNT(*) - COUNT(id_tienda) AS nulos, COUNT(DISTINCT id_tienda) AS distintos, COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT id_devolucion, id_trans_origen, art_id, id_tienda, fec_devolucion, qty_devuelta, motivo_cod, canal_devolucion, estado_devolucion, vr_reembolso FROM post_devoluciones) z) AS filas_repetidas FROM post_devoluciones
UNION ALL
SELECT 'post_devoluciones' AS tabla, 'fec_devolucion' AS columna, COUNT(*) AS filas, COUNT(*) - COUNT(fec_devolucion) AS nulos, COUNT(DISTINCT fec_devolucion) AS distintos, COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT id_devolucion, id_trans_origen, art_id, id_tienda, fec_devolucion, qty_devuelta, motivo_cod, canal_devolucion, estado_devolucion, vr_reembolso FROM post_devoluciones) z) AS filas_repetidas FROM post_devoluciones
UNION ALL
SELECT 'post_devoluciones' AS tabla, 'qty_devuelta' AS columna, COUNT(*) AS filas, COUNT(*) - COUNT(qty_devuelta) AS nulos, COUNT(DISTINCT qty_devuelta) AS distintos, COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT id_devolucion, id_trans_origen, art_id, id_tienda, fec_devolucion, qty_devuelta, motivo_cod, canal_devolucion, estado_devolucion, vr_reembolso FROM post_devoluciones) z) AS filas_repetidas FROM post_devoluciones
UNION ALL
SELECT 'post_devoluciones' AS tabla, 'motivo_cod' AS columna, COUNT(*) AS filas, COUNT(*) - COUNT(motivo_cod) AS nulos, COUNT(DISTINCT motivo_cod) AS distintos, COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT id_devolucion, id_trans_origen, art_id, id_tienda, fec_devolucion, qty_devuelta, motivo_cod, canal_devolucion, estado_devolucion, vr_reembolso FROM post_devoluciones) z) AS filas_repetidas FROM post_devoluciones
UNION ALL
SELECT 'post_devoluciones' AS tabla, 'canal_devolucion' AS columna, COUNT(*) AS filas, COUNT(*) - COUNT(canal_devolucion) AS nulos, COUNT(DISTINCT canal_devolucion) AS distintos, COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT id_devolucion, id_trans_origen, art_id, id_tienda, fec_devolucion, qty_devuelta, motivo_cod, canal_devolucion, estado_devolucion, vr_reembolso FROM post_devoluciones) z) AS filas_repetidas FROM post_devoluciones
UNION ALL
SELECT 'post_devoluciones' AS tabla, 'estado_devolucion' AS columna, COUNT(*) AS filas, COUNT(*) - COUNT(estado_devolucion) AS nulos, COUNT(DISTINCT estado_devolucion) AS distintos, COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT id_devolucion, id_trans_origen, art_id, id_tienda, fec_devolucion, qty_devuelta, motivo_cod, canal_devolucion, estado_devolucion, vr_reembolso FROM post_devoluciones) z) AS filas_repetidas FROM post_devoluciones
UNION ALL
SELECT 'post_devoluciones' AS tabla, 'vr_reembolso' AS columna, COUNT(*) AS filas, COUNT(*) - COUNT(vr_reembolso) AS nulos, COUNT(DISTINCT vr_reembolso) AS distintos, COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT id_devolucion, id_trans_origen, art_id, id_tienda, fec_devolucion, qty_devuelta, motivo_cod, canal_devolucion, estado_devolucion, vr_reembolso FROM post_devoluciones) z) AS filas_repetidas FROM post_devoluciones
