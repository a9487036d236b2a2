-- clean_articulos: the expected result, written in DuckDB SQL over the raw source tables.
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
)
SELECT * FROM ca
