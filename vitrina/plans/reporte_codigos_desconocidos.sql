-- reporte_codigos_desconocidos: the expected result, written in DuckDB SQL over the raw source tables.
SELECT 'mstr_proveedores' AS tabla, 'pais_origen' AS columna, pais_origen AS valor, COUNT(*) AS filas FROM mstr_proveedores WHERE pais_origen IS NULL OR pais_origen NOT IN ('Colombia', 'Mexico', 'Chile', 'Peru', 'Ecuador') GROUP BY pais_origen
UNION ALL
SELECT 'mstr_articulos' AS tabla, 'id_categ_n1' AS columna, id_categ_n1 AS valor, COUNT(*) AS filas FROM mstr_articulos WHERE id_categ_n1 IS NULL OR id_categ_n1 NOT IN ('Alimentos y bebidas', 'Cuidado personal e higiene', 'Hogar y limpieza', 'Electronica y tecnologia', 'Ropa y calzado basico', 'Bebes y maternidad') GROUP BY id_categ_n1
UNION ALL
SELECT 'mstr_articulos' AS tabla, 'unid_medida' AS columna, unid_medida AS valor, COUNT(*) AS filas FROM mstr_articulos WHERE unid_medida IS NULL OR unid_medida NOT IN ('UND', 'KG', 'LT', 'PAQ') GROUP BY unid_medida
UNION ALL
SELECT 'mstr_tiendas' AS tabla, 'tipo_tienda' AS columna, tipo_tienda AS valor, COUNT(*) AS filas FROM mstr_tiendas WHERE tipo_tienda IS NULL OR tipo_tienda NOT IN ('Hipermercado', 'Supermercado', 'Conveniencia', 'Ecommerce') GROUP BY tipo_tienda
UNION ALL
SELECT 'mstr_tiendas' AS tabla, 'id_pais' AS columna, id_pais AS valor, COUNT(*) AS filas FROM mstr_tiendas WHERE id_pais IS NULL OR id_pais NOT IN ('CO', 'MX', 'CL', 'PE', 'EC') GROUP BY id_pais
UNION ALL
SELECT 'crm_miembros' AS tabla, 'genero' AS columna, genero AS valor, COUNT(*) AS filas FROM crm_miembros WHERE genero IS NULL OR genero NOT IN ('M', 'F') GROUP BY genero
UNION ALL
SELECT 'crm_miembros' AS tabla, 'rango_edad' AS columna, rango_edad AS valor, COUNT(*) AS filas FROM crm_miembros WHERE rango_edad IS NULL OR rango_edad NOT IN ('18-25', '26-35', '36-45', '46-60', '60+') GROUP BY rango_edad
UNION ALL
SELECT 'crm_miembros' AS tabla, 'canal_pref' AS columna, canal_pref AS valor, COUNT(*) AS filas FROM crm_miembros WHERE canal_pref IS NULL OR canal_pref NOT IN ('Tienda', 'Web', 'App', 'Marketplace') GROUP BY canal_pref
UNION ALL
SELECT 'trans_ventas' AS tabla, 'tipo_pago' AS columna, tipo_pago AS valor, COUNT(*) AS filas FROM trans_ventas WHERE tipo_pago IS NULL OR tipo_pago NOT IN ('Efectivo', 'Tarjeta', 'PSE', 'Nequi', 'Transferencia') GROUP BY tipo_pago
UNION ALL
SELECT 'trans_ventas' AS tabla, 'canal_venta' AS columna, canal_venta AS valor, COUNT(*) AS filas FROM trans_ventas WHERE canal_venta IS NULL OR canal_venta NOT IN ('Tienda', 'Web', 'App', 'Marketplace') GROUP BY canal_venta
UNION ALL
SELECT 'mkt_visitas_canal' AS tabla, 'canal_visita' AS columna, canal_visita AS valor, COUNT(*) AS filas FROM mkt_visitas_canal WHERE canal_visita IS NULL OR canal_visita NOT IN ('Tienda', 'Web', 'App', 'Marketplace') GROUP BY canal_visita
UNION ALL
SELECT 'mkt_visitas_canal' AS tabla, 'tipo_interaccion' AS columna, tipo_interaccion AS valor, COUNT(*) AS filas FROM mkt_visitas_canal WHERE tipo_interaccion IS NULL OR tipo_interaccion NOT IN ('Vista producto', 'Busqueda', 'Entrada tienda', 'Carrito') GROUP BY tipo_interaccion
UNION ALL
SELECT 'post_devoluciones' AS tabla, 'motivo_cod' AS columna, motivo_cod AS valor, COUNT(*) AS filas FROM post_devoluciones WHERE motivo_cod IS NULL OR motivo_cod NOT IN ('DEFECTO', 'TALLA', 'GARANTIA', 'CLIENTE', 'OTRO') GROUP BY motivo_cod
UNION ALL
SELECT 'post_devoluciones' AS tabla, 'canal_devolucion' AS columna, canal_devolucion AS valor, COUNT(*) AS filas FROM post_devoluciones WHERE canal_devolucion IS NULL OR canal_devolucion NOT IN ('Tienda', 'Web', 'App', 'Marketplace') GROUP BY canal_devolucion
UNION ALL
SELECT 'post_devoluciones' AS tabla, 'estado_devolucion' AS columna, estado_devolucion AS valor, COUNT(*) AS filas FROM post_devoluciones WHERE estado_devolucion IS NULL OR estado_devolucion NOT IN ('Aprobada', 'Rechazada', 'Pendiente') GROUP BY estado_devolucion
