"""Approximate aggregates, heavy hitters and reproducible samples.

These trade exactness for a bounded, small state per group, which matters on
visit tables with hundreds of millions of members: HyperLogLog++ sketches
for distinct counts, Greenwald-Khanna summaries for quantiles, and hash-based
Bernoulli sampling that gives the same rows whatever the partitioning.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketches (about 16 KB per group).
DISTINCT_RSD = 0.01
# Quantile summaries keep rank error below 1 / accuracy.
QUANTILE_ACCURACY = 10_000
HEAVY_HITTER_SHARE = 0.01


def approx_visitantes_distintos(visits: DataFrame, products: DataFrame,
                                rsd: float = DISTINCT_RSD) -> DataFrame:
    """Exact visits and approximate distinct visiting members per (channel, category)."""
    return (
        visits.join(products.select("art_id", "id_categ_n1"), "art_id")
        .groupBy(F.col("canal_visita").alias("canal"), F.col("id_categ_n1").alias("categoria"))
        .agg(F.count(F.lit(1)).alias("visitas"),
             F.approx_count_distinct("id_miembro", rsd).alias("visitantes_aprox"))
    )


def approx_cuantiles_venta(fact: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile of net sale value per channel.

    Each reported value is one of the channel's values, with rank error at
    most n / ``accuracy``.
    """
    q = F.percentile_approx("vr_venta_neto", [0.5, 0.9, 0.99], accuracy)
    return (
        fact.where(F.col("vr_venta_neto").isNotNull())
        .groupBy("canal_venta")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("canal_venta", "n",
                *[F.col("_q")[i].cast("decimal(18,2)").alias(name)
                  for i, name in enumerate(("p50", "p90", "p99"))])
    )


def approx_productos_mas_visitados(visits: DataFrame, share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Products receiving at least ``share`` of all visits, with their visit counts.

    Products are master data (thousands), so per-product counts reduce to a
    few thousand rows per task in the map-side aggregation; the counts are
    therefore exact, which is within any heavy-hitter error bound, and no
    sketch is needed.
    """
    per_product = visits.groupBy("art_id").agg(F.count(F.lit(1)).alias("visitas_aprox"))
    total = visits.agg(F.count(F.lit(1))).scalar()
    return per_product.where(F.col("visitas_aprox") >= F.lit(share) * total)


def uniform_hash(seed: int, cols: list[str]) -> Column:
    """A number in [0, 1) from a 64-bit hash of the row's values and ``seed``."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    return F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53))


def muestra_ventas_por_canal(fact: DataFrame, fraction: float = 0.01, seed: int = 42,
                             fractions: Mapping[str, float] | None = None) -> DataFrame:
    """Bernoulli sample of sales rows, stratified by channel.

    Every row of a channel is kept with probability ``fractions[channel]``
    (default ``fraction``), decided by a hash of the row and the seed, so the
    same seed returns the same rows whatever the partitioning or file order.
    """
    rate = F.lit(fraction)
    for channel, f in (fractions or {}).items():
        rate = F.when(F.col("canal_venta") == F.lit(channel), F.lit(f)).otherwise(rate)
    return fact.where(uniform_hash(seed, fact.columns) < rate)
