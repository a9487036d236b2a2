"""Conversion for any range of dates from small daily summaries.

Distinct members cannot be added up over days: who comes on two days counts
once. A theta sketch of the members of a day can be merged with those of other
days, and intersected with the sketch of buyers, without the members.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.functions.expressions import safe_ratio

# Exact up to 2**14 members; beyond that the standard error is 0.8 %.
SKETCH_SIZE = 14


def daily_summaries(visits: DataFrame, fact: DataFrame, products: DataFrame) -> DataFrame:
    """One row per day, channel and category: visits, and sketches of visitors and of buyers."""
    category = products.select("art_id", F.col("id_categ_n1").alias("categoria"))
    visited = visits.select("art_id", F.col("fec_visita").alias("fecha"), F.col("canal_visita").alias("canal"),
                            F.lit(1).alias("visita"), F.col("id_miembro").alias("visitante"))
    bought = fact.select("art_id", F.col("fec_trans").alias("fecha"), F.col("canal_venta").alias("canal"),
                         F.lit(0).alias("visita"), F.col("id_miembro").alias("comprador"))
    return (
        visited.unionByName(bought, allowMissingColumns=True).where("fecha is not null").join(category, "art_id")
        .groupBy("fecha", "canal", "categoria")
        .agg(F.sum("visita").cast("bigint").alias("visitas"),
             F.theta_sketch_agg("visitante", SKETCH_SIZE).alias("visitantes"),
             F.theta_sketch_agg("comprador", SKETCH_SIZE).alias("compradores"))
    )


def conversion_between(summaries: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Visits, visitors, buyers among them and conversion per channel and category.

    Reads only the summaries from ``first`` to ``last``, both included. Cells without
    a visit in that time are absent.
    """
    merged = summaries.where(F.col("fecha").between(first, last)).groupBy("canal", "categoria").agg(
        F.sum("visitas").alias("visitas"), F.theta_union_agg("visitantes", SKETCH_SIZE).alias("_visitors"),
        F.theta_union_agg("compradores", SKETCH_SIZE).alias("_buyers")).where("visitas > 0")
    return merged.select(
        "canal", "categoria", "visitas", F.theta_sketch_estimate("_visitors").alias("clientes_visitantes"),
        F.theta_sketch_estimate(F.theta_intersection("_visitors", "_buyers")).alias("clientes_compradores"),
    ).withColumn("tasa_conversion", safe_ratio("clientes_compradores", "clientes_visitantes", 0.0))
