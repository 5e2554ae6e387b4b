"""Business constants and feed field names shared by every job.

Callers may pass their own values wherever a function takes one of these as a
default argument; nothing here is read from the environment.
"""

from __future__ import annotations

# Time zone used when a site has none on record.
DEFAULT_TIME_ZONE = "America/Sao_Paulo"

# Shipping-deadline buckets in business order (rank 0 to 4); any other label,
# and a missing one, ranks UNKNOWN_DEADLINE_RANK.
DEADLINE_ORDER = ("Data Limite", "D+1", "D+2", "D+3", "D+4+")
UNKNOWN_DEADLINE_RANK = 999

# Internal channels (transfers and distribution) that are not customer orders.
INTERNAL_CHANNELS = ("TRF", "DIST")

# Warehouse stages: open backlog, dispatch, and everything else.
OPEN_STAGE = "ABERTOS"
DISPATCH_STAGE = "EXPEDIÇÃO"
OTHER_STAGE = "OUTROS"
STAGES = (OPEN_STAGE, DISPATCH_STAGE, OTHER_STAGE)

# Stage of each known warehouse status: eleven dispatch statuses, then ten
# open ones. Matching is exact (case, blanks and accents count).
DEFAULT_STATUS_STAGES = (
    ("ALTERAÇÃO DE TRANSPORTADORA", DISPATCH_STAGE),
    ("CANCELAMENTO DE NF", DISPATCH_STAGE),
    ("CONFERENCIA COM ERRO", DISPATCH_STAGE),
    ("CONFERENCIA OK", DISPATCH_STAGE),
    ("EMISSAO DE NOTA FISCAL", DISPATCH_STAGE),
    ("EXCLUSAO DE VOLUME NA CARGA", DISPATCH_STAGE),
    ("FECHAMENTO DE GAIOLA", DISPATCH_STAGE),
    ("FINALIZACAO DE VOLUMES", DISPATCH_STAGE),
    ("INCLUSAO DE VOLUME NA CARGA", DISPATCH_STAGE),
    ("NOTA FISCAL ACEITA", DISPATCH_STAGE),
    ("REABERTURA DE VOLUMES", DISPATCH_STAGE),
    ("EXCLUSAO DE ONDA DE COLETA", OPEN_STAGE),
    ("FIM DE PICKING", OPEN_STAGE),
    ("INCLUSAO EM ONDA DE COLETA", OPEN_STAGE),
    ("INCLUSAO EM PROGRAMA DE COLETA", OPEN_STAGE),
    ("INICIO DE CONFERENCIA", OPEN_STAGE),
    ("INICIO DE PICKING", OPEN_STAGE),
    ("NAO ROMANEADO", OPEN_STAGE),
    ("PEDIDO NAO CONFORMIDADE", OPEN_STAGE),
    ("PICKING LIBERADO", OPEN_STAGE),
    ("RECEBIMENTO DO HOST", OPEN_STAGE),
)

# Feed names as logged per request.
ORDER_FEED = "PEDIDOS"
TOTAL_FEED = "TODOS"
TRANSFER_FEED = "TRF"
DISTRIBUTION_FEED = "DIST"
BILLING_FEEDS = (TOTAL_FEED, TRANSFER_FEED, DISTRIBUTION_FEED)

# Size of the top-k status reports.
TOP_K = 10

# Drill-down value meaning "no filter on this field".
NO_FILTER = "Todos"

# Hour of a billing period label: the first two consecutive ASCII digits.
HOUR_PATTERN = "([0-9]{2})"

# Landed order feed field -> engine name. Values stay text until coerced.
ORDER_FIELD_NAMES = (
    ("entrega", "delivery"),
    ("qt_pecas", "pieces"),
    ("status", "status"),
    ("tipo_limite", "deadline"),
    ("tipo_item", "item_type"),
    ("canal", "channel"),
    ("transportadora", "carrier"),
    ("obs", "note"),
    ("id_pedido", "order_ref"),
    ("dt_limite", "due_text"),
    ("cep_destino", "postal_code"),
    ("peso_kg", "weight_text"),
)

# Landed billing feed field -> engine name of the coerced measure.
BILLING_MEASURE_NAMES = (
    ("faturados", "invoiced"),
    ("expedidos", "shipped"),
    ("incluidos", "entered"),
    ("aprovados", "approved"),
)

# Keys of a raw order answer (upper case, as sent); landed columns are the
# same names in lower case.
ORDER_ANSWER_KEYS = tuple(raw.upper() for raw, _ in ORDER_FIELD_NAMES)
BILLING_ANSWER_KEYS = ("PERIODO", "FATURADOS", "EXPEDIDOS", "INCLUIDOS", "APROVADOS")

# Defaults used when an order field is not a usable number.
DEFAULT_DELIVERY = 1.0
DEFAULT_PIECES = 0.0
