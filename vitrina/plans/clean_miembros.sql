-- clean_miembros: the expected result, written in DuckDB SQL over the raw source tables.
WITH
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
)
SELECT * FROM cm
