"""Shared SQL fragments for the DuckDB reference queries.

The reference queries prioritize clarity over scalability and share no code with the Spark jobs
they validate.
"""

SALE = "invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id"
KEY = "src_partition, src_offset"
IS_HOME = "country = 'United Kingdom'"
HAS_VALID_FEATURES = "quantity IS NOT NULL AND isfinite(unit_price::DOUBLE)"
AMOUNT = "(quantity * unit_price::DECIMAL(28, 2))"
REVENUE = f"coalesce(sum({AMOUNT}), 0)::DECIMAL(38, 2)"
MONTH = "date_trunc('month', invoice_date)::DATE"
BATCH_INTERVAL_ID = "floor(epoch_us(broker_ts) / 15000000)"
CURRENT_MODEL = "saved_models WHERE model_name = 'current'"

SATISFIES_CONSTRAINTS = """coalesce(
    length(invoice_no) <= 30 AND length(stock_code) <= 30 AND length(description) <= 1000
    AND length(country) <= 1000 AND coalesce(length(customer_id), 0) <= 30, false)"""

CONSTRAINT_VIOLATIONS = """
    if(invoice_no IS NULL, 'null_invoice_no', NULL),
    if(stock_code IS NULL, 'null_stock_code', NULL),
    if(length(invoice_no) > 30, 'long_invoice_no', NULL),
    if(length(stock_code) > 30, 'long_stock_code', NULL),
    if(length(customer_id) > 30, 'long_customer_id', NULL),
    if(length(description) > 1000, 'long_description', NULL),
    if(length(country) > 1000, 'long_country', NULL)"""

STORED_LINES = f"""(
    SELECT 'home' AS target, {KEY}, batch_no, {SALE}, NULL::VARCHAR AS country, prediction
    FROM home_lines
    UNION ALL
    SELECT 'other', {KEY}, batch_no, {SALE}, country, NULL FROM other_lines)"""

# The five initial centroids, drawn from a standard normal distribution with seed 1.
SEEDED_MODEL = """(
    SELECT cluster_no, x::DOUBLE AS center_quantity, y::DOUBLE AS center_price, 1e0 AS weight
    FROM (VALUES
        (0, '1.6243453636632417', '-0.6117564136500754'),
        (1, '-0.5281717522634557', '-1.0729686221561705'),
        (2, '0.8654076293246785', '-2.3015386968802827'),
        (3, '1.74481176421648', '-0.7612069008951028'),
        (4, '0.31903909605709857', '-0.2493703754774101')) seeds(cluster_no, x, y))"""


def is_number(text: str) -> str:
    return rf"regexp_full_match({text}, ' *[+-]?[0-9]+(\.[0-9]+)? *')"


def as_int(text: str) -> str:
    return f"if({is_number(text)}, try_cast(split_part(trim({text}), '.', 1) AS INTEGER), NULL)"


def as_price(text: str) -> str:
    truncated = rf"regexp_extract({text}, '[+-]?[0-9]+(\.[0-9]{{1,3}})?')"
    rounded = f"round(try_cast({truncated} AS DECIMAL(30, 3)), 2)"
    return f"if({is_number(text)}, try_cast({rounded} AS DECIMAL(10, 2)), NULL)"


def as_time(text: str) -> str:
    parsed = f"try_strptime({text}, '%Y-%m-%d %H:%M:%S')"
    return f"if(year({parsed}) > 0 AND strftime({parsed}, '%Y-%m-%d %H:%M:%S') = {text}, {parsed}, NULL)"


def split_csv_fields(record: str) -> str:
    """Build SQL to split a record into unquoted fields (null if empty); bad quoting yields null."""
    field_pattern = '"(?:[^"]|"")*"|[^",]*'
    text = f"replace({record}, chr(10), '')"
    return f"""if(
        regexp_full_match({text}, '(?:{field_pattern})(?:,(?:{field_pattern}))*'),
        [nullif(if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f), '')
            FOR f IN regexp_extract_all(',' || {text}, ',({field_pattern})', 1)],
        NULL)"""


def quoted(text: str) -> str:
    needs_quotes = rf"""regexp_matches({text}, '[,"\r\n]')"""
    return f"""if({needs_quotes}, '"' || replace({text}, '"', '""') || '"', {text})"""


def csv_record(index: str, price: str, customer: str, country: str) -> str:
    fields = [
        index,
        *map(quoted, ["invoice_no", "stock_code", "description"]),
        "quantity",
        "strftime(invoice_date, '%Y-%m-%d %H:%M:%S')",
        price,
        quoted(customer),
        quoted(country),
    ]
    return "concat({})".format(", ',', ".join(fields))


TYPED_FIELDS = rf"""
    fields[2] AS invoice_no, fields[3] AS stock_code, fields[4] AS description,
    {as_int("fields[5]")} AS quantity, {as_time("fields[6]")} AS invoice_date,
    {as_price("fields[7]")} AS unit_price,
    regexp_replace(fields[8], '\.0$', '') AS customer_id, fields[9] AS country"""

SPLIT_MESSAGES = f"""(
    SELECT {KEY}, broker_ts, {split_csv_fields("decode(msg_value)")} AS fields
    FROM (SELECT DISTINCT * FROM topic_messages))"""

PARSED_MESSAGES = f"(SELECT {KEY}, broker_ts, {TYPED_FIELDS} FROM {SPLIT_MESSAGES})"

HIGHEST_OFFSETS = f"""(
    SELECT src_partition, max(src_offset) AS stored_offset FROM {STORED_LINES} GROUP BY ALL)"""


def nearest_center(centers: str, x: str = "quantity", y: str = "unit_price") -> str:
    """Build SQL for the squared ``distance`` and ``label`` of the nearest row in ``centers``."""
    dx = f"({x}::DOUBLE - center_quantity)"
    dy = f"({y}::DOUBLE - center_price)"
    return f"""(
        SELECT min({{'distance': {dx} * {dx} + {dy} * {dy}, 'label': cluster_no}})
            FILTER (isfinite({dx}) AND isfinite({dy}))
        FROM {centers})"""


# Recursive CTE of online model state after each step; ``first_step - 1`` is the initial state.
# Requires the tables steps(step), points(model, step, x, y) and
# starts(model, decay, first_step, cluster_no, center_quantity, center_price, weight).
ONLINE_VERSIONS = f"""
versions AS (
    SELECT model, decay::DOUBLE AS decay, (first_step - 1)::BIGINT AS step, cluster_no,
        0::BIGINT AS points, center_quantity, center_price, weight, false AS was_split
    FROM starts
    UNION ALL (
        WITH labelled AS (
            SELECT model, x, y,
                {nearest_center("versions WHERE versions.model = points.model", "x", "y")}.label
                    AS cluster_no
            FROM points
            WHERE (model, step - 1) IN (SELECT (model, step) FROM versions)),
        tallies AS (
            SELECT model, cluster_no, count(*) AS m, fsum(x) AS sx, fsum(y) AS sy
            FROM labelled GROUP BY ALL),
        moved AS (
            SELECT model, decay, step + 1 AS next_step, cluster_no, coalesce(m, 0) AS added,
                weight * decay AS w, w + added AS new_weight,
                coalesce((center_quantity * w + sx) / (w + m), center_quantity) AS x,
                coalesce((center_price * w + sy) / (w + m), center_price) AS y
            FROM versions LEFT JOIN tallies USING (model, cluster_no)
            WHERE step + 1 IN (SELECT step FROM steps)),
        weighed AS (
            SELECT *,
                first({{'no': cluster_no, 'weight': new_weight, 'x': x, 'y': y}})
                    OVER (PARTITION BY model ORDER BY new_weight DESC, cluster_no) AS heavy,
                first({{'no': cluster_no, 'weight': new_weight}})
                    OVER (PARTITION BY model ORDER BY new_weight, cluster_no) AS light
            FROM moved),
        judged AS (
            SELECT *, if(cluster_no = heavy.no, 1e-14, -1e-14) AS nudge,
                light.weight < 1e-8 * heavy.weight AND cluster_no IN (heavy.no, light.no) AS splits
            FROM weighed)
        SELECT model, decay, next_step, cluster_no, added,
            if(splits, heavy.x + nudge * greatest(abs(heavy.x), 1), x),
            if(splits, heavy.y + nudge * greatest(abs(heavy.y), 1), y),
            if(splits, (heavy.weight + light.weight) / 2, new_weight),
            splits
        FROM judged))"""

SEEDED_START = (
    f"SELECT '' AS model, 0.9 AS decay, 0 AS first_step, * FROM {SEEDED_MODEL}"
)
