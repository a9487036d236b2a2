"""Names that were probably entered twice under slightly different spellings.

Names are compared by their sets of three neighbouring characters. Comparing all
pairs is avoided by prefix filtering: with the parts of every name in one order,
rarest first, two similar names must share one of their first few parts. Only
names that do are compared in full, so no pair is missed, however common its
other parts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def normalised(name: str) -> F.Column:
    """Lower case, white space joined to one blank, none at the ends."""
    return F.btrim(F.regexp_replace(F.lower(name), r"[\s\x0B]+", " "))


def similar_names(names: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Pairs of ids in one table whose names are similar.

    ``names`` has ``tabla``, ``id`` and ``nombre``. Returns ``tabla``, ``id_a`` <
    ``id_b`` and ``similitud``, shared parts over all parts of both names, where it
    reaches ``threshold``. Of several names of an id the most similar pair
    counts. Null and empty names are left out, repeated rows change nothing.
    """
    entries = names.select("tabla", "id", normalised("nombre").alias("nombre")).where("nombre <> '' and id is not null").distinct()
    parts = F.when(F.length("nombre") < 3, F.array("nombre")).otherwise(F.array_distinct(F.transform(
        F.sequence(F.lit(1), F.length("nombre") - 2), lambda i: F.substring("nombre", i, 3))))
    texts = entries.select("tabla", "nombre").distinct().select("tabla", "nombre", F.explode(parts).alias("parte"))
    common = texts.groupBy("tabla", "parte").agg(F.count("*").alias("n"))
    sets = texts.join(common, ["tabla", "parte"]).groupBy("tabla", "nombre").agg(
        F.array_sort(F.collect_list(F.struct("n", "parte"))).alias("partes")).withColumn("partes", F.col("partes.parte"))
    # Names that share none of these cannot share enough of the others.
    first = F.size("partes") - F.ceil(F.size("partes") * F.lit(threshold) - 1e-9).cast("int") + 1
    keyed = sets.select("tabla", "nombre", F.size("partes").alias("n"), F.explode(F.slice("partes", 1, first)).alias("parte"))
    a, b = (keyed.withColumnsRenamed({"nombre": f"nombre_{s}", "n": f"n_{s}"}) for s in "ab")
    near = a.join(b, ["tabla", "parte"]).where(
        (F.col("nombre_a") < F.col("nombre_b")) & (F.least("n_a", "n_b") >= F.greatest("n_a", "n_b") * F.lit(threshold) - 1e-9)
    ).select("tabla", "nombre_a", "nombre_b").distinct()
    for s in "ab":
        near = near.join(sets.withColumnsRenamed({"nombre": f"nombre_{s}", "partes": f"partes_{s}"}), ["tabla", f"nombre_{s}"])
    shared = F.size(F.array_intersect("partes_a", "partes_b"))
    alike = near.withColumn("similitud", shared / (F.size("partes_a") + F.size("partes_b") - shared)).where(
        F.col("similitud") >= threshold).select("tabla", "nombre_a", "nombre_b", "similitud")

    own = [entries.withColumnsRenamed({"id": f"id_{s}", "nombre": f"nombre_{s}"}) for s in "ab"]
    different = alike.join(own[0], ["tabla", "nombre_a"]).join(own[1], ["tabla", "nombre_b"])
    equal = own[0].withColumnRenamed("nombre_a", "nombre").join(
        own[1].withColumnRenamed("nombre_b", "nombre"), ["tabla", "nombre"]).where("id_a < id_b").withColumn("similitud", F.lit(1.0))
    pairs = reduce(DataFrame.union, (p.select("tabla", "id_a", "id_b", "similitud") for p in (different, equal)))
    return pairs.where("id_a <> id_b").groupBy(
        "tabla", F.least("id_a", "id_b").alias("id_a"), F.greatest("id_a", "id_b").alias("id_b")).agg(F.max("similitud").alias("similitud"))
