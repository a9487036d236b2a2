"""Channel conversion, funnels, visit attribution and co-purchase analysis.

Distinct-member counts are computed from one aggregation on (cell, member):
visit and sale rows are tagged, unioned and grouped once, so the only large
shuffle is keyed on the member and a promoted product or busy store cannot
concentrate the work in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrina.functions.codes import INTERACTIONS
from vitrina.functions.expressions import safe_ratio, sum_or_zero


def _cell_rows(visits: DataFrame, fact: DataFrame, products: DataFrame) -> DataFrame:
    """Visit and sale rows tagged on (canal, categoria, id_miembro)."""
    cat = products.select("art_id", F.col("id_categ_n1").alias("categoria"))
    v = visits.join(cat, "art_id").select(
        F.col("canal_visita").alias("canal"), "categoria", "id_miembro",
        F.lit(1).alias("_visit"), F.lit(0).alias("_sale"),
        F.lit(None).cast("decimal(18,2)").alias("_net"))
    s = fact.join(cat, "art_id").select(
        F.col("canal_venta").alias("canal"), "categoria", "id_miembro",
        F.lit(0).alias("_visit"), F.lit(1).alias("_sale"),
        F.col("vr_venta_neto").alias("_net"))
    return v.unionByName(s)


def member_cell_totals(visits: DataFrame, fact: DataFrame, products: DataFrame) -> DataFrame:
    """Visit rows, sale rows and net sales per (canal, categoria, id_miembro).

    Rows without a member form one null-member group per cell; they count
    in the cell totals but never as a visitor or buyer.
    """
    return (
        _cell_rows(visits, fact, products)
        .groupBy("canal", "categoria", "id_miembro")
        .agg(F.sum("_visit").cast("bigint").alias("_visits"),
             F.sum("_sale").cast("bigint").alias("_sales"),
             F.sum("_net").cast("decimal(28,2)").alias("_net"))
    )


def conversion_from_member_cells(per_member: DataFrame) -> DataFrame:
    """The conversion KPI from member-cell totals (see :func:`member_cell_totals`)."""
    known = F.col("id_miembro").isNotNull()
    visited = known & (F.col("_visits") > 0)
    cells = (
        per_member.groupBy("canal", "categoria")
        .agg(
            F.sum("_visits").cast("bigint").alias("visitas"),
            F.count_if(visited).alias("clientes_visitantes"),
            F.sum("_sales").cast("bigint").alias("compras"),
            sum_or_zero("_net").alias("ventas_netas"),
            F.count_if(visited & (F.col("_sales") > 0)).alias("clientes_compradores"),
        )
        .where(F.col("visitas") > 0)
    )
    return cells.select(
        "canal", "categoria", "visitas", "clientes_visitantes", "compras", "ventas_netas",
        "clientes_compradores",
        safe_ratio("clientes_compradores", "clientes_visitantes", 0.0).alias("tasa_conversion"),
        safe_ratio("ventas_netas", "compras", 0.0).alias("ticket_promedio"),
    )


def kpi_conversion_canal_categoria(visits: DataFrame, fact: DataFrame,
                                   products: DataFrame) -> DataFrame:
    """Visits, visitors, purchases, converted members, conversion and ticket per cell.

    A member converts in a (channel, category) cell when they both visited
    and bought there, at any dates. Purchases and net sales cover all buyers.
    Cells with sales but no visits are absent.
    """
    return conversion_from_member_cells(member_cell_totals(visits, fact, products))


FUNNEL_COLUMNS = ("vista_producto", "busqueda", "entrada_tienda", "carrito")


def embudo_canal(visits: DataFrame, fact: DataFrame) -> DataFrame:
    """Per visit channel: members reaching each interaction, visitors and buyers."""
    flags = {
        name: F.max(F.when(F.col("tipo_interaccion") == F.lit(kind), 1).otherwise(0))
        for name, kind in zip(FUNNEL_COLUMNS, INTERACTIONS)
    }
    v = visits.where(F.col("id_miembro").isNotNull()).select(
        F.col("canal_visita").alias("canal"), "id_miembro", "tipo_interaccion",
        F.lit(1).alias("_visit"), F.lit(0).alias("_sale"))
    s = fact.where(F.col("id_miembro").isNotNull()).select(
        F.col("canal_venta").alias("canal"), "id_miembro",
        F.lit(None).cast("string").alias("tipo_interaccion"),
        F.lit(0).alias("_visit"), F.lit(1).alias("_sale"))
    per_member = (
        v.unionByName(s).groupBy("canal", "id_miembro")
        .agg(F.max("_visit").alias("_visit"), F.max("_sale").alias("_sale"),
             *[e.alias(n) for n, e in flags.items()])
        .where(F.col("_visit") == 1)
    )
    return per_member.groupBy("canal").agg(
        F.count(F.lit(1)).alias("visitantes"),
        *[F.sum(n).cast("bigint").alias(n) for n in FUNNEL_COLUMNS],
        F.sum("_sale").cast("bigint").alias("compradores"),
    ).select("canal", "visitantes", *FUNNEL_COLUMNS, "compradores")


def atribucion_visita_compra(fact: DataFrame, visits: DataFrame, days: int = 7) -> DataFrame:
    """Share of sales preceded by a visit of the same member, product and channel.

    Instead of pairing sales with visits, both are put in order of date for each
    member, product and channel, and a sale looks at the last visit before it.
    So a sale is counted once however many visits explain it. Sales without a
    member or product have no visit, and are spread by their id.
    """
    nobody = F.when(F.col("id_miembro").isNull() | F.col("art_id").isNull(), F.col("id_trans"))
    sold = fact.select("id_miembro", "art_id", "canal_venta", F.col("fec_trans").alias("_day"), nobody.alias("_spread"),
                       F.lit(None).cast("date").alias("_visit"), "vr_venta_neto", F.lit(True).alias("_sale"))
    seen = visits.where("id_miembro is not null and art_id is not null and fec_visita is not null").select(
        "id_miembro", "art_id", F.col("canal_visita").alias("canal_venta"), F.col("fec_visita").alias("_day"),
        F.lit(None).cast("bigint").alias("_spread"), F.col("fec_visita").alias("_visit"),
        F.lit(None).cast(fact.schema["vr_venta_neto"].dataType).alias("vr_venta_neto"), F.lit(False).alias("_sale"))
    # Visits of the same day count, whatever their order.
    upto = Window.partitionBy("id_miembro", "art_id", "canal_venta", "_spread").orderBy("_day").rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    hits = sold.unionByName(seen).withColumn("_last", F.max("_visit").over(upto)).where("_sale")
    hit = F.coalesce(F.datediff("_day", "_last") <= days, F.lit(False)) & F.col("canal_venta").isNotNull()
    return (
        hits.groupBy("canal_venta")
        .agg(
            F.count(F.lit(1)).alias("ventas"),
            F.count_if(hit).alias("atribuidas"),
            sum_or_zero(F.when(hit, F.col("vr_venta_neto"))).alias("ventas_netas_atribuidas"),
        )
        .withColumn("tasa", F.col("atribuidas").cast("double") / F.col("ventas").cast("double"))
    )


def afinidad_categorias(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Members who bought from both categories of every unordered category pair.

    Each member's distinct categories are gathered (bounded by the number of
    categories in the product master), and pairs are formed from that small
    set, never from sale rows.
    """
    member_cats = (
        fact.where(F.col("id_miembro").isNotNull())
        .join(products.select("art_id", "id_categ_n1"), "art_id")
        .groupBy("id_miembro")
        .agg(F.array_sort(F.collect_set("id_categ_n1")).alias("_cats"))
    )
    singles = (member_cats.select(F.explode("_cats").alias("categoria"))
               .groupBy("categoria").agg(F.count(F.lit(1)).alias("_members")))
    pairs = (
        member_cats
        .select(F.posexplode("_cats").alias("_i", "categoria_a"), "_cats")
        .select("categoria_a",
                F.explode(F.slice("_cats", F.col("_i") + 2, F.size("_cats"))).alias("categoria_b"))
        .groupBy("categoria_a", "categoria_b")
        .agg(F.count(F.lit(1)).alias("miembros_ambas"))
    )
    a = singles.select(F.col("categoria").alias("categoria_a"), F.col("_members").alias("miembros_a"))
    b = singles.select(F.col("categoria").alias("categoria_b"), F.col("_members").alias("miembros_b"))
    return (pairs.join(a, "categoria_a").join(b, "categoria_b")
            .select("categoria_a", "categoria_b", "miembros_ambas", "miembros_a", "miembros_b"))


def pares_productos_frecuentes(fact: DataFrame, min_baskets: int = 3) -> DataFrame:
    """Product pairs bought together in at least ``min_baskets`` baskets.

    A basket is what a member bought in a store on a day. Products in fewer
    baskets cannot be part of such a pair and are dropped first; the
    remaining products of a basket meet in a join on the basket.
    """
    basket = ["id_miembro", "id_tienda", "fec_trans"]
    items = (fact.where(F.col("id_miembro").isNotNull() & F.col("fec_trans").isNotNull() & F.col("art_id").isNotNull())
             .select(*basket, "art_id").distinct())
    singles = items.groupBy("art_id").agg(F.count(F.lit(1)).alias("_baskets")).where(F.col("_baskets") >= min_baskets)
    frequent = items.join(singles, "art_id")
    a = frequent.select(*(F.col(c).alias(f"_{c}") for c in basket), F.col("art_id").alias("art_a"),
                        F.col("_baskets").alias("cestas_a"))
    b = frequent.select(*basket, F.col("art_id").alias("art_b"), F.col("_baskets").alias("cestas_b"))
    same = [F.col(f"_{c}").eqNullSafe(F.col(c)) for c in basket]
    return (a.join(b, [*same, F.col("art_a") < F.col("art_b")])
            .groupBy("art_a", "art_b", "cestas_a", "cestas_b").agg(F.count(F.lit(1)).alias("cestas"))
            .where(F.col("cestas") >= min_baskets)
            .select("art_a", "art_b", "cestas", "cestas_a", "cestas_b"))
