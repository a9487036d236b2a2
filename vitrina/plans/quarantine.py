"""Which clean rows are unfit for the KPIs, and why."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrina import schemas as S

DATE_COLUMNS = {S.SALES: "fec_trans", S.VISITS: "fec_visita", S.STOCK: "fec_snapshot", S.RETURNS: "fec_devolucion"}
REASONS = "motivos"


def _known(df: DataFrame, ids: DataFrame, column: str, flag: str) -> DataFrame:
    """Add ``flag``, true where ``column`` is among the first column of ``ids``."""
    listed = ids.select(F.col(ids.columns[0]).alias(column)).distinct().withColumn(flag, F.lit(True))
    return df.join(listed, column, "left")


def judged_rows(df: DataFrame, name: str, members: DataFrame, products: DataFrame, stores: DataFrame,
                sales: DataFrame) -> DataFrame:
    """Clean rows of the source ``name`` with ``motivos``, the reasons against each in alphabetical order.

    ``FECHA``: no date; ``MIEMBRO``: an unknown member (none is an anonymous
    customer, and fine); ``PRODUCTO``, ``TIENDA``: unknown product or store;
    ``VENTA``: a return of an unknown sale; ``VERSION``: its id is on several
    clean rows. Usable rows have no reason. The four last arguments hold known
    ids in their first columns. Rows that come grouped by their id are not moved again.
    """
    key = S.SOURCE_SCHEMAS[name].names[0]
    out = df.withColumn("_versions", F.count(F.lit(1)).over(Window.partitionBy(key)))
    out = _known(_known(out, products, "art_id", "_product"), stores, "id_tienda", "_store")
    reasons = {"FECHA": F.col(DATE_COLUMNS[name]).isNull()}
    if "id_miembro" in df.columns:
        out = _known(out, members, "id_miembro", "_member")
        reasons["MIEMBRO"] = F.col("id_miembro").isNotNull() & F.col("_member").isNull()
    reasons["PRODUCTO"] = F.col("_product").isNull()
    reasons["TIENDA"] = F.col("_store").isNull()
    if name == S.RETURNS:
        out = _known(out, sales, "id_trans_origen", "_sale")
        reasons["VENTA"] = F.col("_sale").isNull()
    reasons["VERSION"] = F.col("_versions") > 1
    found = F.array_compact(F.array(*[F.when(broken, F.lit(reason)) for reason, broken in reasons.items()]))
    return out.select(*df.columns, found.alias(REASONS))
