"""Documented code lists and labels of the retail sources.

These values are part of the data contract; results depend on them matching
exactly (case and blanks included).
"""

from __future__ import annotations

# Country code of a store -> country name.
COUNTRY_NAMES = {
    "CO": "Colombia",
    "MX": "Mexico",
    "CL": "Chile",
    "PE": "Peru",
    "EC": "Ecuador",
}

# Store formats that are upper-cased in the store dimension.
STORE_FORMATS_UPPER = {
    "Hipermercado": "HIPERMERCADO",
    "Supermercado": "SUPERMERCADO",
    "Conveniencia": "CONVENIENCIA",
    "Ecommerce": "ECOMMERCE",
}

# Distribution zones by country code; every other code is in the south zone.
ANDEAN_COUNTRY_CODES = ("CO", "EC", "PE")
NORTH_COUNTRY_CODES = ("MX",)
ZONE_ANDEAN, ZONE_NORTH, ZONE_SOUTH = "ANDINA", "NORTE", "SUR"

# Return reason code -> label; unknown or missing reasons are "No informado".
RETURN_REASONS = {
    "DEFECTO": "Producto defectuoso",
    "TALLA": "Problema de talla",
    "GARANTIA": "Garantia",
    "CLIENTE": "Decision del cliente",
    "OTRO": "Otro motivo",
}
NOT_REPORTED = "No informado"

# RFM customer segments, from the lowest score bucket to the highest.
RFM_SEGMENTS = ("Bajo valor", "En riesgo", "Potencial", "Alto valor", "Champions")

# Documented value lists of the coded text columns of the raw sources.
CHANNELS = ("Tienda", "Web", "App", "Marketplace")
COUNTRY_NAME_LIST = ("Colombia", "Mexico", "Chile", "Peru", "Ecuador")
CATEGORIES = (
    "Alimentos y bebidas",
    "Cuidado personal e higiene",
    "Hogar y limpieza",
    "Electronica y tecnologia",
    "Ropa y calzado basico",
    "Bebes y maternidad",
)
UNITS = ("UND", "KG", "LT", "PAQ")
STORE_FORMATS = ("Hipermercado", "Supermercado", "Conveniencia", "Ecommerce")
COUNTRY_CODES = ("CO", "MX", "CL", "PE", "EC")
GENDERS = ("M", "F")
AGE_BANDS = ("18-25", "26-35", "36-45", "46-60", "60+")
PAYMENT_TYPES = ("Efectivo", "Tarjeta", "PSE", "Nequi", "Transferencia")
INTERACTIONS = ("Vista producto", "Busqueda", "Entrada tienda", "Carrito")
REASON_CODES = ("DEFECTO", "TALLA", "GARANTIA", "CLIENTE", "OTRO")
RETURN_STATES = ("Aprobada", "Rechazada", "Pendiente")

# (table, column) -> documented list, for the unknown-code report.
CODED_COLUMNS: dict[tuple[str, str], tuple[str, ...]] = {
    ("mstr_proveedores", "pais_origen"): COUNTRY_NAME_LIST,
    ("mstr_articulos", "id_categ_n1"): CATEGORIES,
    ("mstr_articulos", "unid_medida"): UNITS,
    ("mstr_tiendas", "tipo_tienda"): STORE_FORMATS,
    ("mstr_tiendas", "id_pais"): COUNTRY_CODES,
    ("crm_miembros", "genero"): GENDERS,
    ("crm_miembros", "rango_edad"): AGE_BANDS,
    ("crm_miembros", "canal_pref"): CHANNELS,
    ("trans_ventas", "tipo_pago"): PAYMENT_TYPES,
    ("trans_ventas", "canal_venta"): CHANNELS,
    ("mkt_visitas_canal", "canal_visita"): CHANNELS,
    ("mkt_visitas_canal", "tipo_interaccion"): INTERACTIONS,
    ("post_devoluciones", "motivo_cod"): REASON_CODES,
    ("post_devoluciones", "canal_devolucion"): CHANNELS,
    ("post_devoluciones", "estado_devolucion"): RETURN_STATES,
}
