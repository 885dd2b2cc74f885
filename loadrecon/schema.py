"""Column names, labels and fixed values shared by every job.

Data values (status labels, header names, file-name parts) stay in the
Spanish spelling that the ERP exports and the delivery flow use; column
names of our own tables are English.
"""

from __future__ import annotations

# Header names of the ERP exports, matched exactly after trimming.
HEADER_ITEM_CODE = "Código de artículo"
HEADER_PRODUCT_NAME = "Nombre del producto"
HEADER_QUANTITY = "Cantidad"
HEADER_ISSUE_STATUS = "Estado de la emisión"
HEADER_PALLET_ID = "Id de pallet"
HEADER_ORIGINAL_CODE = "Artículo original"
HEADER_PROJECT = "Nombre"
HEADER_LOAD_SHEET = "Hoja de carga"

# Request export: our column -> header, all required.
REQUEST_HEADERS = {
    "item_code": HEADER_ITEM_CODE,
    "product_name": HEADER_PRODUCT_NAME,
    "quantity": HEADER_QUANTITY,
}
REQUEST_REQUIRED = [HEADER_ITEM_CODE, HEADER_PRODUCT_NAME, HEADER_QUANTITY]

# Loaded export: our column -> header; the last three may be absent.
LOAD_HEADERS = {
    "item_code": HEADER_ITEM_CODE,
    "original_code": HEADER_ORIGINAL_CODE,
    "quantity": HEADER_QUANTITY,
    "issue_status": HEADER_ISSUE_STATUS,
    "pallet_id": HEADER_PALLET_ID,
    "project": HEADER_PROJECT,
    "load_sheet": HEADER_LOAD_SHEET,
}
LOAD_REQUIRED = [HEADER_ITEM_CODE, HEADER_QUANTITY, HEADER_ISSUE_STATUS, HEADER_PALLET_ID]

SIDE_REQUEST = "request"
SIDE_LOADED = "loaded"

# Tokens that a tab-separated paste reads as missing (the pandas 2.x defaults).
NA_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None",
    "n/a", "nan", "null",
]

# Issue status of loaded lines that actually ship.
SELECTED_STATUS = "Seleccionado"

# Report status labels.
PENDING = "Pendiente"
INCOMPLETE = "Incompleto"
EXCESS = "Excedente"
UNREQUESTED = "No Solicitado"
COMPLETE = "Completo"
REVIEW = "Revisar"

# Name given to loaded items that no request line names.
UNREQUESTED_NAME = "Artículo no en la solicitud original"

# Sentinels of the report.
NO_SUBSTITUTION = "---"
NO_PALLETS = "---"
PARTIAL_PREFIX = "Parcial: "
TOTAL_PREFIX = "Total: "

# Run metadata defaults.
DEFAULT_PROJECT = "Sin_Nombre"
DEFAULT_LOAD_SHEET = "Sin_Hoja"

# Priority of statuses in the printed report; anything else sorts last (99).
STATUS_RANK = {
    INCOMPLETE: 1,
    PENDING: 2,
    COMPLETE: 3,
    EXCESS: 4,
    UNREQUESTED: 5,
    REVIEW: 6,
}
OTHER_RANK = 99

# Severity tone, emoji tag and text tag of each status; other statuses get the last row.
STATUS_TAGS = {
    COMPLETE: ("green", "✅", ":) OK"),
    PENDING: ("red", "🔴", ":( PEND"),
    INCOMPLETE: ("amber", "🟡", ":/ INC"),
    EXCESS: ("blue", "🔵", ":+ EXC"),
    UNREQUESTED: ("blue", "⚪", ":? NS"),
}
OTHER_TAGS = ("neutral", "ℹ️", ":i INFO")

# Outbox naming.
OUTBOX_FOLDER = "informes/"
STEM_PREFIX = "Conciliacion_"
MANIFEST_SUFFIX = "_metadata.json"
BODY_SUFFIX = "_email.html"
ATTACHMENT_SUFFIXES = (".csv", ".xlsx")
SUBJECT_PREFIX = "Informe de Conciliación - "
SUBJECT_SHEET = " - Hoja "

# Manifest keys, in the order they are written.
MANIFEST_KEYS = [
    "fecha_generacion",
    "nombre_archivo",
    "ruta_archivo",
    "obra",
    "hoja_carga",
    "correo_destino",
    "enviar_correo",
]

RETENTION_DAYS = 10

REPORT_COLUMNS = [
    "run_id",
    "item_code",
    "product_name",
    "status",
    "substituted_by",
    "requested_qty",
    "loaded_qty",
    "difference",
    "fulfilment",
    "pallets",
]

QTY_TYPE = "decimal(28,6)"
