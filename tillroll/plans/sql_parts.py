"""DuckDB SQL fragments shared by the reference queries."""

from tillroll.functions.avro import WRITER_SCHEMAS
from tillroll.schemas import DECLARED_ORDER, ORDER, PROCESSED_ORDER

POSITION = "topic, partition_id, msg_offset"
TIME_ORDER = f"msg_time, {POSITION}"
CUSTOMER = "user_id, customer_name, customer_tier"
IS_CUSTOMER = (
    "user_id IS NOT NULL AND customer_name IS NOT NULL AND customer_tier IS NOT NULL"
)
IS_VALID = "coalesce(isfinite(amount) AND amount > 0 AND item <> '', false)"
ORDER_FIELDS = ", ".join(ORDER)
PROCESSED_FIELDS = ", ".join(PROCESSED_ORDER)
DECLARED_FIELDS = ", ".join(DECLARED_ORDER)
PRICE_FIELDS = "customer_name, customer_tier, discount, amount_after_discount"

RULE_MESSAGE = """CASE
    WHEN amount IS NULL THEN 'Invalid amount: null'
    WHEN isnan(amount) THEN 'Invalid amount: NaN'
    WHEN isinf(amount) THEN 'Invalid amount: ' || replace(amount::VARCHAR, 'inf', 'Infinity')
    WHEN amount <= 0 THEN 'Invalid amount: ' || amount::VARCHAR
    WHEN coalesce(item, '') = '' THEN 'Missing item field'
END"""


def distinct_rows(table: str, time_col: str = "msg_time") -> str:
    """Return SQL that deduplicates `table` and converts `time_col` to a timezone-naive UTC timestamp."""
    return f"(SELECT DISTINCT * REPLACE (make_timestamp(epoch_us({time_col})) AS {time_col}) FROM {table})"


def money(amount: str) -> str:
    return f"CASE WHEN isfinite({amount}) THEN printf('%.2f', {amount})::DECIMAL(38, 2) END"


def minute(time_expr: str = "msg_time") -> str:
    return f"epoch_ms(date_trunc('minute', {time_expr}))"


def parse_iso_timestamp(text: str) -> str:
    pattern = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\dZ"
    is_iso_format = (
        f"regexp_full_match({text}, '{pattern}') AND NOT starts_with({text}, '0000')"
    )
    return (
        f"CASE WHEN {is_iso_format} THEN try_strptime({text}, '%Y-%m-%dT%H:%M:%SZ') END"
    )


def lag_status(lag: str) -> str:
    return f"CASE WHEN {lag} < 100 THEN 'OK' WHEN {lag} < 1000 THEN 'WARN' ELSE 'CRITICAL' END"


def with_net(orders: str) -> str:
    return f"(SELECT *, {money('amount_after_discount')} AS net FROM {orders})"


def filter_paid_orders(orders: str) -> str:
    return f"(FROM {orders} WHERE user_id IS NOT NULL AND net IS NOT NULL AND amount_after_discount > 0)"


def priced(orders_with_profiles: str) -> str:
    """Return SQL that adds the four PRICE_FIELDS to orders that have `name` and `tier` columns."""
    return f"""(
    SELECT o.*, coalesce(o.name, 'UNKNOWN') AS customer_name, coalesce(o.tier, 'UNKNOWN') AS customer_tier,
           coalesce(d.discount, 0) AS discount,
           printf('%.2f', amount * (1 - coalesce(d.discount, 0)))::DOUBLE AS amount_after_discount
    FROM {orders_with_profiles} o LEFT JOIN tier_discounts d ON d.tier = coalesce(o.tier, 'UNKNOWN'))"""


def enriched(orders: str) -> str:
    return priced(
        f"(FROM {orders} LEFT JOIN user_profiles USING (user_id) WHERE {IS_VALID})"
    )


def statistics(orders: str) -> str:
    return f"""(
    SELECT {CUSTOMER}, count(*) AS total_orders, sum(net)::DOUBLE AS lifetime_spend,
           sum(net)::DOUBLE / count(net) AS avg_order_value, max(net)::DOUBLE AS largest_order
    FROM {orders} WHERE {IS_CUSTOMER} GROUP BY ALL)"""


def top_five(stats: str) -> str:
    return f"""(
    SELECT (row_number() OVER (ORDER BY lifetime_spend DESC, {CUSTOMER}))::INT AS place,
           {CUSTOMER}, total_orders, lifetime_spend
    FROM {stats} WHERE lifetime_spend IS NOT NULL QUALIFY place <= 5)"""


def running_totals(orders: str) -> str:
    return f"""(
    SELECT *, sum(net) OVER so_far AS total, count(*) OVER so_far AS orders_so_far
    FROM {filter_paid_orders(orders)} WINDOW so_far AS (PARTITION BY user_id ORDER BY {TIME_ORDER}))"""


def threshold_crossings(orders: str) -> str:
    return f"(FROM {running_totals(orders)} WHERE total > 50 AND total - net <= 50)"


def user_windows(orders: str) -> str:
    """Return SQL for per-user one-minute windows, with the latest paid order time across all users as `present`."""
    return f"""(
    SELECT user_id, window_start, window_start + 60000 AS window_end, count(*) AS order_count,
           sum(net)::DOUBLE AS total_revenue, epoch_ms(max(max(msg_time)) OVER ()) AS present
    FROM (SELECT *, {minute()} AS window_start FROM {filter_paid_orders(orders)}) GROUP BY user_id, window_start)"""


def closed_user_windows(orders: str) -> str:
    return f"(FROM {user_windows(orders)} WHERE window_end <= present)"


def category_windows(orders: str) -> str:
    return f"""(
    SELECT category, count(*) AS orders, sum(net)::DOUBLE AS revenue,
           {minute()} AS window_start, {minute()} + 60000 AS window_end
    FROM {orders} WHERE category IS NOT NULL GROUP BY ALL)"""


def visits(orders: str) -> str:
    return f"""(
    SELECT user_id, min(msg_time) AS first_order_at, max(msg_time) AS last_order_at, count(*) AS orders,
           sum(net)::DOUBLE AS spend
    FROM (SELECT *, count(*) FILTER (pause > 300000000) OVER (PARTITION BY user_id ORDER BY {TIME_ORDER}) AS visit
          FROM (SELECT *, epoch_us(msg_time)
                          - epoch_us(lag(msg_time) OVER (PARTITION BY user_id ORDER BY {TIME_ORDER})) AS pause
                FROM {filter_paid_orders(orders)}))
    GROUP BY user_id, visit)"""


def positions(*tables: str) -> str:
    return (
        "("
        + " UNION ".join(f"SELECT {POSITION} FROM {table}" for table in tables)
        + ")"
    )


def _decode_zigzag(rows: str) -> str:
    """Return SQL that consumes a zigzag varint from the start of the hex string `rest` and decodes it into `number`."""
    zigzag = """list_sum(list_transform(range(len(head) // 2),
        lambda i: (('0x' || substr(head, 2 * i + 1, 2))::INT & 127)::HUGEINT << (7 * i)))"""
    return f"""(
    SELECT * EXCLUDE (head, zigzag) REPLACE (
        CASE WHEN zigzag % 2 = 0 THEN zigzag // 2 ELSE -(zigzag + 1) // 2 END AS number,
        substr(rest, len(head) + 1) AS rest)
    FROM (SELECT *, {zigzag} AS zigzag
          FROM (SELECT *, regexp_extract(rest, '^([89A-F].){{0,9}}[0-7].') AS head FROM {rows}))
    WHERE head <> '' OFFSET 0)"""


def _decode_string(rows: str, name: str) -> str:
    return f"""(
    SELECT * REPLACE (substr(rest, 2 * number::INT + 1) AS rest),
           try(decode(unhex(left(rest, 2 * number::INT)))) AS {name}
    FROM (FROM {_decode_zigzag(rows)} WHERE 2 * number BETWEEN 0 AND len(rest) OFFSET 0)
    WHERE {name} IS NOT NULL OFFSET 0)"""


def _decode_double(rows: str, name: str) -> str:
    big_endian = " || ".join(f"substr(rest, {pos}, 2)" for pos in range(15, 0, -2))
    return f"""(
    SELECT * EXCLUDE (bits, exponent, fraction) REPLACE (substr(rest, 17) AS rest),
           CASE WHEN bits >> 63 = 1 THEN -1 ELSE 1 END * CASE
               WHEN exponent = 2047 THEN (CASE WHEN fraction = 0 THEN 'inf' ELSE 'nan' END)::DOUBLE
               WHEN exponent = 0 THEN fraction * pow(2, -1074)
               ELSE (fraction + pow(2, 52)) * pow(2, exponent - 1075) END AS {name}
    FROM (SELECT *, ('0x' || {big_endian})::UBIGINT AS bits, ((bits >> 52) & 2047)::INT AS exponent,
                 bits & 4503599627370495 AS fraction
          FROM {rows} WHERE len(rest) >= 16) OFFSET 0)"""


def _avro_orders() -> str:
    headers = ", ".join(f"'{schema_id:010X}'" for schema_id in WRITER_SCHEMAS)
    rows = f"""(
    SELECT *, left(hex(msg_value), 10) AS header, substr(hex(msg_value), 11) AS rest, 0::HUGEINT AS number
    FROM {ORDER_LOG} WHERE header IN ({headers}))"""
    rows = f"(SELECT *, try_cast(number AS INT) AS order_id FROM {_decode_zigzag(rows)} WHERE order_id IS NOT NULL)"
    rows = _decode_double(
        _decode_string(_decode_string(rows, "user_id"), "item"), "amount"
    )
    rows = _decode_string(_decode_string(rows, "category"), "created_at")
    # If `source` is absent, decode an empty placeholder string and then convert it to null.
    rows = _decode_zigzag(
        f"(SELECT * REPLACE (if(header = '0000000007', '00', rest) AS rest) FROM {rows})"
    )
    rows = f"""(
    SELECT * REPLACE (if(number = 0, '00', rest) AS rest), number AS branch FROM {rows} WHERE number IN (0, 1))"""
    return f"""(
    SELECT {POSITION}, msg_time, {ORDER_FIELDS}
    FROM (SELECT * REPLACE (CASE WHEN branch = 1 THEN source END AS source) FROM {_decode_string(rows, "source")}))"""


def _json_orders() -> str:
    def extract_field(name: str, dtype: str) -> str:
        value = "value ->> '$'" if dtype == "string" else f"try_cast(value AS {dtype})"
        return f"any_value({value}) FILTER (key = '{name}') AS {name}"

    double_fields = ", ".join(
        f"'{name}'" for name, dtype in PROCESSED_ORDER.items() if dtype == "double"
    )
    return f"""(
    SELECT {POSITION}, msg_time, {", ".join(extract_field(name, dtype) for name, dtype in PROCESSED_ORDER.items())}
    FROM {JSON_FIELDS} GROUP BY {POSITION}, msg_time
    HAVING bool_and(CASE
        WHEN type = 'NULL' THEN true
        WHEN key = 'order_id' THEN type IN ('BIGINT', 'UBIGINT') AND try_cast(value AS INT) IS NOT NULL
        WHEN key IN ({double_fields})
            THEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND coalesce(isfinite(try_cast(value AS DOUBLE)), false)
        ELSE true END))"""


REQUESTS = distinct_rows("order_requests", "received_at")
ORDER_LOG = distinct_rows("order_log")
PROCESSED_LOG = distinct_rows("processed_log")
DEAD_LETTERS = distinct_rows("dead_letter_log")
PROFILE_LOG = distinct_rows("profile_log")
COMMITS = distinct_rows("offset_commits", "committed_at")
POLLS = distinct_rows("partition_bounds", "polled_at")
HISTORY = with_net(distinct_rows("order_history"))

# The last occurrence of each top-level field of each JSON object; one row of nulls for an empty object.
JSON_FIELDS = f"""(
    SELECT {POSITION}, msg_time, key, type, value
    FROM (SELECT *, try(decode(msg_value)) AS text FROM {PROCESSED_LOG} WHERE try(json_type(text)) = 'OBJECT')
    LEFT JOIN json_each(text) ON true
    QUALIFY row_number() OVER (PARTITION BY {POSITION}, key ORDER BY id DESC) = 1)"""

AVRO_ORDERS = _avro_orders()
LIVE_ORDERS = with_net(_json_orders())
UNARCHIVED_ORDERS = f"""(
    FROM {LIVE_ORDERS}
    LEFT JOIN (SELECT topic, partition_id, max(msg_offset) AS last_archived FROM order_history GROUP BY ALL)
        USING (topic, partition_id)
    WHERE last_archived IS NULL OR msg_offset > last_archived)"""
