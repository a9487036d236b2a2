"""Product, store and member dimensions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.functions.codes import (
    ANDEAN_COUNTRY_CODES,
    COUNTRY_NAMES,
    NORTH_COUNTRY_CODES,
    NOT_REPORTED,
    STORE_FORMATS_UPPER,
    ZONE_ANDEAN,
    ZONE_NORTH,
    ZONE_SOUTH,
)
from vitrina.functions.expressions import lookup, recode
from vitrina.operators.cleaning import MISSING_TEXT

# Share of the list price kept as estimated margin.
MARGIN_RATE = "0.30"


def dim_productos(products: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Every clean product row with its supplier's attributes and a 30% margin.

    A product whose supplier is null or unknown keeps one row with null
    supplier columns. Both tables carry ``activo``: the product's becomes
    ``activo_x`` and the supplier's ``activo_y``.
    """
    sup = suppliers.select(
        "id_proveedor", "razon_social", "pais_origen", "tiempo_repo_dias",
        "calificacion_calidad", F.col("activo").alias("activo_y"))
    prod_cols = [F.col(c).alias("activo_x") if c == "activo" else F.col(c)
                 for c in products.columns]
    joined = products.select(*prod_cols).join(sup, "id_proveedor", "left")
    return joined.select(
        *[c if c != "activo" else "activo_x" for c in products.columns],
        "razon_social", "pais_origen", "tiempo_repo_dias", "calificacion_calidad", "activo_y",
        F.col("id_categ_n1").alias("categoria_nivel_1"),
        F.col("id_categ_n2").alias("categoria_nivel_2"),
        F.col("id_categ_n3").alias("categoria_nivel_3"),
        (F.col("precio_lista") * F.lit(MARGIN_RATE).cast("decimal(2,2)"))
        .cast("decimal(20,4)").alias("margen_estimado"),
    )


def distribution_zone(code: str = "id_pais"):
    c = F.col(code)
    return (F.when(c.isin(*ANDEAN_COUNTRY_CODES), F.lit(ZONE_ANDEAN))
            .when(c.isin(*NORTH_COUNTRY_CODES), F.lit(ZONE_NORTH))
            .otherwise(F.lit(ZONE_SOUTH)))


def dim_tiendas(stores: DataFrame) -> DataFrame:
    """Stores with country name, city label, upper-cased known formats and zone."""
    return stores.select(
        "id_tienda", "nom_tienda",
        recode("tipo_tienda", STORE_FORMATS_UPPER).alias("tipo_tienda"),
        "id_ciudad", "id_pais", "metros_cuadrados", "activo", "fec_apertura",
        lookup("id_pais", COUNTRY_NAMES).alias("pais"),
        F.concat(F.lit("Ciudad_"), F.col("id_ciudad").cast("string")).alias("ciudad"),
        distribution_zone().alias("zona_distribucion"),
    )


def dim_clientes(members: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Clean members (hashes included) with tenure in days up to ``as_of``.

    ``as_of`` defaults to the run date. Missing gender (the clean layer's
    filler text) reads ``No informado``; its hash stays that of the filler.
    """
    as_of_col = F.current_date() if as_of is None else F.lit(as_of).cast("date")
    genero = F.col("genero")
    return members.select(
        "id_miembro", "fec_registro", "id_ciudad",
        F.when(genero == F.lit(MISSING_TEXT), F.lit(NOT_REPORTED))
        .otherwise(F.coalesce(genero, F.lit(NOT_REPORTED))).alias("genero"),
        "rango_edad", "canal_pref", "activo", "fec_ultima_compra",
        "genero_hash", "rango_edad_hash",
        F.datediff(as_of_col, F.col("fec_registro")).alias("antiguedad_dias"),
    )
