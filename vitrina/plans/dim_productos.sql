-- dim_productos: the expected result, written in DuckDB SQL over the raw source tables.
WITH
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
dimp AS (
  SELECT a.art_id, a.cod_barra, a.desc_art, a.id_categ_n1, a.id_categ_n2, a.id_categ_n3, a.id_proveedor,
    a.precio_lista, a.peso_kg, a.unid_medida, a.activo AS activo_x, a.fec_alta,
    p.razon_social, p.pais_origen, p.tiempo_repo_dias, p.calificacion_calidad, p.activo AS activo_y,
    a.id_categ_n1 AS categoria_nivel_1, a.id_categ_n2 AS categoria_nivel_2, a.id_categ_n3 AS categoria_nivel_3,
    CAST(a.precio_lista * 0.30 AS DECIMAL(20,4)) AS margen_estimado
  FROM ca a LEFT JOIN cp p ON a.id_proveedor = p.id_proveedor
)
SELECT * FROM dimp
