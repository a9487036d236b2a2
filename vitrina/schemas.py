"""Declared schemas of the eight raw retail sources.

Table and column names are the data contract of the raw layer. Money is
``decimal(18,2)``; ids are ``bigint``; every field is nullable because raw
loads can carry gaps anywhere.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

MONEY = DecimalType(18, 2)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


SUPPLIERS = "mstr_proveedores"
PRODUCTS = "mstr_articulos"
STORES = "mstr_tiendas"
MEMBERS = "crm_miembros"
SALES = "trans_ventas"
VISITS = "mkt_visitas_canal"
STOCK = "inv_stock_diario"
RETURNS = "post_devoluciones"

SOURCE_SCHEMAS: dict[str, StructType] = {
    SUPPLIERS: _schema(
        ("id_proveedor", LongType()),
        ("razon_social", StringType()),
        ("pais_origen", StringType()),
        ("tiempo_repo_dias", LongType()),
        ("calificacion_calidad", DoubleType()),
        ("activo", BooleanType()),
    ),
    PRODUCTS: _schema(
        ("art_id", LongType()),
        ("cod_barra", StringType()),
        ("desc_art", StringType()),
        ("id_categ_n1", StringType()),
        ("id_categ_n2", LongType()),
        ("id_categ_n3", LongType()),
        ("id_proveedor", LongType()),
        ("precio_lista", MONEY),
        ("peso_kg", DoubleType()),
        ("unid_medida", StringType()),
        ("activo", BooleanType()),
        ("fec_alta", DateType()),
    ),
    STORES: _schema(
        ("id_tienda", LongType()),
        ("nom_tienda", StringType()),
        ("tipo_tienda", StringType()),
        ("id_ciudad", LongType()),
        ("id_pais", StringType()),
        ("metros_cuadrados", LongType()),
        ("activo", BooleanType()),
        ("fec_apertura", DateType()),
    ),
    MEMBERS: _schema(
        ("id_miembro", LongType()),
        ("fec_registro", DateType()),
        ("id_ciudad", LongType()),
        ("genero", StringType()),
        ("rango_edad", StringType()),
        ("canal_pref", StringType()),
        ("activo", BooleanType()),
        ("fec_ultima_compra", DateType()),
    ),
    SALES: _schema(
        ("id_trans", LongType()),
        ("id_miembro", LongType()),
        ("id_tienda", LongType()),
        ("art_id", LongType()),
        ("fec_trans", DateType()),
        ("hra_trans", StringType()),
        ("qty_vendida", LongType()),
        ("precio_unitario_venta", MONEY),
        ("descuento_aplicado", MONEY),
        ("tipo_pago", StringType()),
        ("canal_venta", StringType()),
    ),
    VISITS: _schema(
        ("id_visita", LongType()),
        ("id_miembro", LongType()),
        ("id_tienda", LongType()),
        ("art_id", LongType()),
        ("fec_visita", DateType()),
        ("canal_visita", StringType()),
        ("tipo_interaccion", StringType()),
    ),
    STOCK: _schema(
        ("id_snapshot", LongType()),
        ("art_id", LongType()),
        ("id_tienda", LongType()),
        ("fec_snapshot", DateType()),
        ("stock_fisico", LongType()),
        ("stock_transito", LongType()),
        ("stock_reservado", LongType()),
        ("stock_minimo_config", LongType()),
        ("stock_maximo_config", LongType()),
    ),
    RETURNS: _schema(
        ("id_devolucion", LongType()),
        ("id_trans_origen", LongType()),
        ("art_id", LongType()),
        ("id_tienda", LongType()),
        ("fec_devolucion", DateType()),
        ("qty_devuelta", LongType()),
        ("motivo_cod", StringType()),
        ("canal_devolucion", StringType()),
        ("estado_devolucion", StringType()),
        ("vr_reembolso", MONEY),
    ),
}

SOURCE_TABLES: tuple[str, ...] = tuple(SOURCE_SCHEMAS)

# Master data stays small as volume grows (thousands of rows); these are the
# only tables the plans ever broadcast, and only after a row-count check.
MASTER_TABLES: tuple[str, ...] = (SUPPLIERS, PRODUCTS, STORES)


# Tables whose rows sharing this id are exact copies (a promise of the loads):
# removing copies on the id plus any subset of columns equals removing them on
# every column and then projecting.
COPY_KEYS: dict[str, str] = {
    VISITS: "id_visita",
    STOCK: "id_snapshot",
    RETURNS: "id_devolucion",
}


def id_column(table: str) -> str:
    """The id of a source table is its first column."""
    return SOURCE_SCHEMAS[table].fields[0].name
