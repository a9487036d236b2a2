-- nombres_similares: the expected result, written in DuckDB SQL over the raw source tables.
WITH
nombres AS (
  SELECT DISTINCT tabla, id, trim(regexp_replace(lower(nombre), '[\s\v]+', ' ', 'g')) AS nombre
  FROM (SELECT 'mstr_proveedores' AS tabla, id_proveedor AS id, razon_social AS nombre FROM mstr_proveedores
        UNION ALL SELECT 'mstr_articulos', art_id, desc_art FROM mstr_articulos)
  WHERE nombre IS NOT NULL
),
partes AS (
  SELECT tabla, id, nombre,
         CASE WHEN length(nombre) < 3 THEN [nombre]
              ELSE list_distinct(list_transform(range(1, length(nombre) - 1), lambda i: substring(nombre, i, 3))) END AS p
  FROM nombres WHERE nombre <> ''
),
pares AS (
  SELECT a.tabla, a.id AS id_a, b.id AS id_b, len(list_intersect(a.p, b.p)) AS comunes, len(a.p) + len(b.p) AS todas
  FROM partes a JOIN partes b ON a.tabla = b.tabla AND a.id < b.id
    AND len(a.p) <= 1.25000001 * len(b.p) AND len(b.p) <= 1.25000001 * len(a.p)
)
SELECT tabla, id_a, id_b, MAX(comunes / (todas - comunes)) AS similitud
FROM pares WHERE comunes / (todas - comunes) >= 0.8 GROUP BY ALL
