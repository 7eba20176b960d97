"""Table schemas, custom-field maps and constants of the car-hire warehouse."""

from __future__ import annotations

from pyspark.sql import types as T

# Pipeline that holds rental deals in the CRM.
RENTAL_PIPELINE_ID = 9877710

# status_sort values that mark a closed deal: won, lost.
WON_SORT = 10000
LOST_SORT = 11000

# Load runs are stamped at this wall-clock time (UTC) on the extract date.
LOAD_HOUR = 3

# Custom-field ids of the car catalog, in output column order, with the type each decodes to.
CAR_FIELDS = [
    ("model", 883383, "text"),
    ("color", 883385, "text"),
    ("year", 883387, "int"),
    ("plate", 883389, "text"),
    ("vin", 883391, "text"),
    ("dailyrate", 883393, "decimal"),
]

# Custom-field ids of the client catalog, in output column order.
CLIENT_FIELDS = [
    ("gender", 883521, "text"),
    ("phone", 883523, "text"),
    ("email", 883525, "text"),
    ("nationality", 883527, "text"),
    ("birth_date", 883529, "epoch_date"),
    ("license", 883531, "text"),
    ("client_name", 883533, "text"),
]

# Custom-field ids of rental leads, in output column order.
LEAD_FIELDS = [
    ("model", 884377, "text"),
    ("plate", 884379, "text"),
    ("dailyrate", 884381, "text"),
    ("client_name", 884383, "text"),
    ("license", 884385, "text"),
    ("rental_start", 883843, "epoch_ts"),
    ("rental_end", 883845, "epoch_ts"),
]


BAG = T.ArrayType(
    T.StructType(
        [
            T.StructField("field_id", T.LongType()),
            T.StructField("values", T.ArrayType(T.StructType([T.StructField("value", T.StringType())]))),
        ]
    )
)


DEC = T.DecimalType(38, 9)
NTZ = T.TimestampNTZType()

_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "string": T.StringType(),
    "boolean": T.BooleanType(),
    "date": T.DateType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "decimal(38,9)": DEC,
}


def _fields(spec: str) -> list[T.StructField]:
    """Fields of a flat column list such as "id bigint, name string" (no session needed)."""
    out = []
    for part in spec.replace("decimal(38,9)", "decimal(38;9)").split(","):
        name, type_name = part.split()
        out.append(T.StructField(name, _TYPES[type_name.replace(";", ",")]))
    return out


CAR_COLS = "id bigint, model string, color string, year int, plate string, vin string, dailyrate decimal(38,9)"
CLIENT_COLS = (
    "id bigint, gender string, phone string, email string, nationality string, birth_date date, "
    "license string, client_name string"
)
LEAD_COLS = (
    "id bigint, name string, status_id bigint, created_at timestamp_ntz, updated_at timestamp_ntz, "
    "model string, plate string, dailyrate string, client_name string, license string, "
    "rental_start timestamp_ntz, rental_end timestamp_ntz, budget decimal(38,9)"
)
STATUS_COLS = (
    "status_id bigint, pipeline_id bigint, pipeline_name string, status_name string, status_sort int, "
    "is_archive boolean"
)
LOAD_COLS = "load_date timestamp_ntz"
SCD_COLS = "valid_from timestamp_ntz, valid_to timestamp_ntz, is_current boolean"


def struct(*parts: str) -> T.StructType:
    fields: list[T.StructField] = []
    for p in parts:
        fields.extend(_fields(p))
    return T.StructType(fields)


STG_CARS = struct(CAR_COLS, LOAD_COLS)
STG_CLIENTS = struct(CLIENT_COLS, LOAD_COLS)
STG_LEADS = struct(LEAD_COLS, LOAD_COLS)
STATUS_STG = struct(STATUS_COLS)
STATUS_DICT = struct(STATUS_COLS, LOAD_COLS)
CARS_HIST = struct(CAR_COLS, SCD_COLS, LOAD_COLS)
CLIENTS_HIST = struct(CLIENT_COLS, SCD_COLS, LOAD_COLS)
LEADS_HIST = struct(LEAD_COLS, SCD_COLS, LOAD_COLS)
DIM_CAR = struct(CAR_COLS, LOAD_COLS)
DIM_CLIENT = struct(CLIENT_COLS, LOAD_COLS)
DIM_STATUS = struct(STATUS_COLS, LOAD_COLS)
FACT_RENTALS = struct(
    "lead_id bigint, car_id bigint, client_id bigint, status_id bigint, status_name string, "
    "created_at timestamp_ntz, updated_at timestamp_ntz, rental_start timestamp_ntz, rental_end timestamp_ntz, "
    "budget decimal(38,9), dailyrate_text string",
    LOAD_COLS,
)
FACT_STATUS_CHANGE = struct(
    "lead_id bigint, change_ts timestamp_ntz, from_status_id bigint, to_status_id bigint, dwell_seconds bigint",
    LOAD_COLS,
)
FACT_FLEET_USAGE_DAY = struct(
    "usage_date date, car_id bigint, plate string, rentals_cnt bigint, is_rented boolean", LOAD_COLS
)

LANDED_PAGES = struct("extract_date date, page int, body string")
LEAD_RECORDS = T.StructType(
    _fields(
        "extract_date date, page int, pos int, id bigint, name string, status_id bigint, pipeline_id bigint, "
        "price decimal(38,9), created_at bigint, updated_at bigint"
    )
    + [T.StructField("custom_fields_values", BAG)]
)

# Attribute columns of each entity (everything but the key).
CAR_ATTRS = [f for f, _, _ in CAR_FIELDS]
CLIENT_ATTRS = [f for f, _, _ in CLIENT_FIELDS]
LEAD_ATTRS = [
    "name", "status_id", "created_at", "updated_at", "model", "plate", "dailyrate",
    "client_name", "license", "rental_start", "rental_end", "budget",
]
STATUS_ATTRS = ["pipeline_id", "pipeline_name", "status_name", "status_sort", "is_archive"]
