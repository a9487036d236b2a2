"""Raw-layer data profiling: column profiles, repeated keys, orphans, unknown codes.

All reports run over the raw tables as stored, before cleaning, and read
only the columns they need.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrina import schemas
from vitrina.functions.codes import CODED_COLUMNS
from vitrina.operators.cleaning import row_digest

# Foreign keys of the raw sources: (table, column) -> (referenced table, its id).
FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = (
    ("mstr_articulos", "id_proveedor", "mstr_proveedores", "id_proveedor"),
    ("trans_ventas", "id_miembro", "crm_miembros", "id_miembro"),
    ("trans_ventas", "art_id", "mstr_articulos", "art_id"),
    ("trans_ventas", "id_tienda", "mstr_tiendas", "id_tienda"),
    ("mkt_visitas_canal", "id_miembro", "crm_miembros", "id_miembro"),
    ("mkt_visitas_canal", "art_id", "mstr_articulos", "art_id"),
    ("mkt_visitas_canal", "id_tienda", "mstr_tiendas", "id_tienda"),
    ("inv_stock_diario", "art_id", "mstr_articulos", "art_id"),
    ("inv_stock_diario", "id_tienda", "mstr_tiendas", "id_tienda"),
    ("post_devoluciones", "art_id", "mstr_articulos", "art_id"),
    ("post_devoluciones", "id_tienda", "mstr_tiendas", "id_tienda"),
    ("post_devoluciones", "id_trans_origen", "trans_ventas", "id_trans"),
)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


ROW_MARKER = "__fila__"


def profile_table(name: str, df: DataFrame) -> DataFrame:
    """Rows, nulls and exact distinct non-null values of every column of one table.

    The table is unpivoted to (column, value-as-text) once and grouped on
    that pair, so one shuffle serves every column; a value repeated in a third
    of the rows collapses in the map-side partial aggregation. A digest of the
    whole row rides along as one more pseudo-column, which gives the
    number of distinct rows in the same pass.
    """
    cols = df.columns
    entries = [F.struct(F.lit(c).alias("columna"), F.col(c).cast("string").cast("binary").alias("valor"))
               for c in cols]
    entries.append(F.struct(F.lit(ROW_MARKER).alias("columna"),
                            row_digest(df).alias("valor")))
    long = df.select(F.explode(F.array(*entries)).alias("_cv")).select("_cv.columna", "_cv.valor")
    per_value = long.groupBy("columna", "valor").agg(F.count(F.lit(1)).alias("_n"))
    per_column = per_value.groupBy("columna").agg(
        F.sum("_n").cast("bigint").alias("filas"),
        F.coalesce(F.sum(F.when(F.col("valor").isNull(), F.col("_n"))), F.lit(0))
        .cast("bigint").alias("nulos"),
        F.count("valor").alias("distintos"),
    )
    # One row per column: the table-wide figure is spread with a tiny window.
    table = Window.partitionBy()
    distinct_rows = F.max(F.when(F.col("columna") == ROW_MARKER, F.col("distintos"))).over(table)
    counted = per_column.withColumn("filas_repetidas", F.col("filas") - distinct_rows)
    # An empty table has no values to count, but still its columns.
    listed = df.sparkSession.createDataFrame([(c,) for c in cols], "columna string")
    return listed.join(counted, "columna", "left").select(
        F.lit(name).alias("tabla"), "columna",
        *(F.coalesce(n, F.lit(0)).cast("bigint").alias(n)
          for n in ("filas", "nulos", "distintos", "filas_repetidas")))


def perfil_columnas(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Column profile of every raw source table."""
    return _union([profile_table(n, df) for n, df in raw.items()])


def reporte_claves_repetidas(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Ids (first column) found in more than one row, with rows and distinct versions.

    Versions are told apart by a digest of the row, so tasks hold no whole rows.
    """
    frames = []
    for name, df in raw.items():
        key = schemas.id_column(name) if name in schemas.SOURCE_SCHEMAS else df.columns[0]
        versions = df.groupBy(key, row_digest(df).alias("_row")).agg(F.count(F.lit(1)).alias("_n"))
        frames.append(
            versions.groupBy(key)
            .agg(F.sum("_n").cast("bigint").alias("filas"),
                 F.count(F.lit(1)).alias("versiones"))
            .where(F.col("filas") > 1)
            .select(F.lit(name).alias("tabla"), F.col(key).cast("bigint").alias("clave"),
                    "filas", "versiones"))
    return _union(frames)


def reporte_huerfanos(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Per foreign key: rows, null keys, orphaned rows and distinct orphaned keys."""
    frames = []
    for table, column, ref_table, ref_column in FOREIGN_KEYS:
        child = raw[table]
        per_key = child.groupBy(F.col(column).alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
        parent = raw[ref_table].select(F.col(ref_column).alias("_k")).where(
            F.col("_k").isNotNull()).distinct()
        k = F.col("_k")
        found = F.coalesce(F.col("_found"), F.lit(False))
        orphaned = k.isNotNull() & ~found
        frames.append(
            per_key.join(parent.withColumn("_found", F.lit(True)), "_k", "left")
            .agg(
                F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("filas"),
                F.coalesce(F.sum(F.when(k.isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("nulos"),
                F.coalesce(F.sum(F.when(orphaned, F.col("_n"))), F.lit(0)).cast("bigint").alias("huerfanas"),
                F.count_if(orphaned).alias("claves_huerfanas"),
            )
            .select(F.lit(table).alias("tabla"), F.lit(column).alias("columna"),
                    "filas", "nulos", "huerfanas", "claves_huerfanas"))
    return _union(frames)


def reporte_codigos_desconocidos(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Rows per value of coded text columns outside their documented list (nulls included)."""
    frames = []
    for (table, column), allowed in CODED_COLUMNS.items():
        if table not in raw:
            continue
        c = F.col(column)
        frames.append(
            raw[table].where(c.isNull() | ~c.isin(*allowed))
            .groupBy(c.alias("valor")).agg(F.count(F.lit(1)).alias("filas"))
            .select(F.lit(table).alias("tabla"), F.lit(column).alias("columna"),
                    "valor", "filas"))
    return _union(frames)
