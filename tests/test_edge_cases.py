"""Hand-built edge cases with hand-derived answers.

All rows below are made up for the tests.
"""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from vitrina import schemas as S
from vitrina.operators.cleaning import clean_table, protect_columns
from vitrina.plans import conversion, dimensions, inventory, quality, returns, sales

D = dt.date


def frame(spark, table, rows):
    """DataFrame of ``table``'s declared schema from dicts (missing fields null)."""
    schema = S.SOURCE_SCHEMAS[table]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def sale(**kw):
    base = dict(id_trans=1, id_miembro=1, id_tienda=1, art_id=1, fec_trans=D(2024, 12, 31),
                hra_trans="10:00:00", qty_vendida=1, precio_unitario_venta=Decimal("1000.00"),
                descuento_aplicado=Decimal("0.00"), tipo_pago="Tarjeta", canal_venta="Tienda")
    base.update(kw)
    return base


def test_dedupe_keeps_rows_sharing_only_the_key(spark):
    rows = [dict(id_proveedor=1, razon_social="A"), dict(id_proveedor=1, razon_social="A"),
            dict(id_proveedor=1, razon_social="B")]
    assert clean_table(frame(spark, S.SUPPLIERS, rows)).count() == 2


def test_fill_touches_text_only_and_is_idempotent(spark):
    df = clean_table(frame(spark, S.SUPPLIERS, [dict(id_proveedor=1)]))
    row = df.first()
    assert row.razon_social == "SIN_DATO" and row.tiempo_repo_dias is None
    assert sorted(clean_table(df).collect()) == sorted(df.collect())


def test_null_gender_is_hashed_as_filler_and_reported_as_not_informed(spark):
    members = protect_columns(clean_table(frame(spark, S.MEMBERS, [dict(id_miembro=1, genero=None)])),
                              ["genero", "rango_edad"])
    row = dimensions.dim_clientes(members, D(2025, 1, 1)).first()
    import hashlib
    assert row.genero == "No informado"
    assert row.genero_hash == hashlib.sha256(b"SIN_DATO").hexdigest()


def test_unknown_country_store(spark):
    stores = clean_table(frame(spark, S.STORES, [dict(id_tienda=1, nom_tienda="Tienda 1", tipo_tienda="Outlet",
                                                       id_ciudad=3, id_pais="BR")]))
    row = dimensions.dim_tiendas(stores).first()
    assert (row.pais, row.zona_distribucion, row.tipo_tienda, row.ciudad) == (None, "SUR", "Outlet", "Ciudad_3")
    products = clean_table(frame(spark, S.PRODUCTS, [dict(art_id=1, id_categ_n1="Hogar y limpieza")]))
    fact = sales.fact_ventas(clean_table(frame(spark, S.SALES, [sale()])))
    assert sales.kpi_ventas_diarias(fact, products, stores).count() == 1
    assert sales.vista_dashboard_ejecutivo(fact, products, stores).count() == 0


def test_net_value_floor_and_discount_flag(spark):
    fact = sales.fact_ventas(frame(spark, S.SALES, [
        sale(precio_unitario_venta=Decimal("3000.00"), descuento_aplicado=Decimal("5000.00")),
        sale(id_trans=2, descuento_aplicado=None)]))
    rows = {r.id_trans: r for r in fact.collect()}
    assert rows[1].vr_venta_neto == Decimal("0.00") and rows[1].ind_descuento is True
    assert rows[2].vr_venta_neto is None and rows[2].ind_descuento is False


def _inventory(spark, sale_rows, stock_rows, lead=3):
    fact = sales.fact_ventas(frame(spark, S.SALES, sale_rows))
    stock = frame(spark, S.STOCK, stock_rows)
    products = frame(spark, S.PRODUCTS, [dict(art_id=1, id_proveedor=1, id_categ_n1="Hogar y limpieza")])
    suppliers = frame(spark, S.SUPPLIERS, [dict(id_proveedor=1, razon_social="P", tiempo_repo_dias=lead)])
    return inventory.fact_inventario(stock, fact, products, suppliers)


def stock(i, fisico, **kw):
    base = dict(id_snapshot=i, art_id=1, id_tienda=1, fec_snapshot=D(2024, 12, 31), stock_fisico=fisico,
                stock_transito=0, stock_reservado=0, stock_minimo_config=5, stock_maximo_config=100)
    base.update(kw)
    return base


def test_window_and_rate(spark):
    sales_rows = [sale(id_trans=i, fec_trans=d, qty_vendida=14)
                  for i, d in enumerate([D(2024, 12, 16), D(2024, 12, 17), D(2024, 12, 31)])]
    rows = {r.id_snapshot: r for r in _inventory(spark, sales_rows, [stock(1, 14), stock(2, 15)]).collect()}
    assert rows[1].promedio_consumo_14dias == 2.0
    assert rows[1].alerta_quiebre_7dias is True and rows[2].alerta_quiebre_7dias is False


def test_alert_boundary_in_doubles(spark):
    sales_rows = [sale(id_trans=1, qty_vendida=7), sale(id_trans=2, qty_vendida=10)]
    row = _inventory(spark, sales_rows, [stock(1, 17)], lead=14).first()
    assert row.alerta_quiebre_7dias is False


def test_no_stock_no_sales(spark):
    rows = _inventory(spark, [sale(art_id=2)], [stock(1, 0),
                                               stock(2, 5, fec_snapshot=D(2024, 12, 30))]).collect()
    assert len(rows) == 1
    assert rows[0].cobertura_dias == 999.0 and rows[0].alerta_quiebre_7dias is False


def test_return_without_sale_and_unknown_reason(spark):
    ret = frame(spark, S.RETURNS, [dict(id_devolucion=1, id_trans_origen=99, art_id=1, id_tienda=1,
                                        fec_devolucion=D(2024, 12, 1), qty_devuelta=1,
                                        motivo_cod="DANADO", canal_devolucion="Web",
                                        estado_devolucion="Aprobada")])
    sal = frame(spark, S.SALES, [sale()])
    products = frame(spark, S.PRODUCTS, [dict(art_id=1, id_proveedor=1, id_categ_n1="Hogar y limpieza")])
    suppliers = frame(spark, S.SUPPLIERS, [dict(id_proveedor=1, razon_social="P")])
    fd = returns.fact_devoluciones(ret, sal, products, suppliers)
    row = fd.first()
    assert row.motivo_desc == "No informado" and row.vr_devolucion_estimado is None
    kpi = returns.kpi_devoluciones_patrones(fd, sales.fact_ventas(sal), products).first()
    assert kpi.valor_devolucion == Decimal("0.00")
    assert kpi.unidades_vendidas is None and kpi.tasa_devolucion_unidades == 0.0


def test_conversion_example(spark):
    visits = frame(spark, S.VISITS, [
        dict(id_visita=1, id_miembro=1, art_id=1, fec_visita=D(2024, 5, 2), canal_visita="Web"),
        dict(id_visita=2, id_miembro=2, art_id=1, fec_visita=D(2024, 5, 2), canal_visita="Web")])
    fact = sales.fact_ventas(frame(spark, S.SALES, [
        sale(id_trans=1, id_miembro=1, fec_trans=D(2024, 5, 1), precio_unitario_venta=Decimal("10.00"),
             canal_venta="Web"),
        sale(id_trans=2, id_miembro=3, precio_unitario_venta=Decimal("30.00"), canal_venta="Web")]))
    products = frame(spark, S.PRODUCTS, [dict(art_id=1, id_categ_n1="Hogar y limpieza")])
    row = conversion.kpi_conversion_canal_categoria(visits, fact, products).first()
    assert (row.tasa_conversion, row.compras, row.ticket_promedio) == (0.5, 2, 20.0)


def test_value_checks_fail_on_null_and_pass_on_empty(spark):
    fact = sales.fact_ventas(frame(spark, S.SALES, [sale(), sale(id_trans=2, descuento_aplicado=None)]))
    empty = fact.limit(0)
    check = quality._all(F.col("vr_venta_neto") >= 0)
    assert fact.agg(check).first()[0] is False
    assert empty.agg(check).first()[0] is True


def test_volume_alert_threshold(spark):
    fact = sales.fact_ventas(frame(spark, S.SALES, [sale(id_trans=i) for i in range(3)]))
    assert quality.volume_alert(fact, 4).first().alerta is True
    assert quality.volume_alert(fact, 3).first().alerta is False
