"""DuckDB SQL equivalents of the plans in `tillstream.plans.processing`."""

from tillstream.plans.common_sql import (
    CURRENT_MODEL,
    SATISFIES_CONSTRAINTS,
    HIGHEST_OFFSETS,
    BATCH_INTERVAL_ID,
    IS_HOME,
    HAS_VALID_FEATURES,
    KEY,
    ONLINE_VERSIONS,
    PARSED_MESSAGES,
    SALE,
    SEEDED_START,
    STORED_LINES,
    TYPED_FIELDS,
    split_csv_fields,
    nearest_center,
)
from tillstream.plans.ingest_sql import EXPORTED_RECORDS
from tillstream.plans.messages_sql import LEGACY_LINES

_BATCH_BY_INTERVAL = f"dense_rank() OVER (ORDER BY {BATCH_INTERVAL_ID}) - 1 AS batch_no"


def _processor_ctes(
    lines_sql: str,
    initial_model_sql: str = SEEDED_START,
    key: str = KEY,
    is_stored: str = SATISFIES_CONSTRAINTS,
) -> str:
    """Build the processor's ``versions`` and ``served`` CTEs from a query of batch-numbered lines."""
    return f"""
    WITH RECURSIVE lines AS MATERIALIZED ({lines_sql}),
    steps AS (SELECT DISTINCT batch_no AS step FROM lines),
    points AS (
        SELECT '' AS model, batch_no AS step, quantity::DOUBLE AS x, unit_price::DOUBLE AS y
        FROM lines WHERE description IS NOT NULL AND {IS_HOME} AND {HAS_VALID_FEATURES}),
    starts AS ({initial_model_sql}),
    {ONLINE_VERSIONS},
    served AS (
        SELECT if({IS_HOME}, 'home', 'other') AS target, {key}, batch_no, {SALE},
            nullif(country, 'United Kingdom') AS country,
            if({IS_HOME}, {nearest_center("versions WHERE step = batch_no")}.label, NULL) AS prediction
        FROM lines WHERE {is_stored})"""


_STREAM_CTES = _processor_ctes(f"SELECT *, {_BATCH_BY_INTERVAL} FROM {PARSED_MESSAGES}")

_CATCH_UP_CTES = _processor_ctes(
    f"""SELECT *, {_BATCH_BY_INTERVAL}
    FROM {PARSED_MESSAGES} LEFT JOIN {HIGHEST_OFFSETS} USING (src_partition)
    WHERE stored_offset IS NULL OR src_offset > stored_offset""",
    f"SELECT '' AS model, 0.9 AS decay, 0 AS first_step, * FROM {CURRENT_MODEL}",
)

_WORKBOOK_LOAD_CTES = _processor_ctes(
    f"""SELECT row_id, 0 AS batch_no, {TYPED_FIELDS}
    FROM (SELECT row_id, {split_csv_fields("csv_record")} AS fields FROM ({EXPORTED_RECORDS}))""",
    key="row_id",
)

_LEGACY_STREAM_CTES = _processor_ctes(
    f"""SELECT *, {_BATCH_BY_INTERVAL}
    FROM (SELECT DISTINCT {KEY}, broker_ts FROM topic_messages)
    LEFT JOIN ({LEGACY_LINES}) USING ({KEY})""",
    is_stored="route <> 'lost'",
)

LEGACY_STREAMED_TABLES = f"{_LEGACY_STREAM_CTES} SELECT * FROM served"

STREAMED_TABLES = f"{_STREAM_CTES} SELECT * FROM served"

LAST_BATCH_TABLES = f"{STREAMED_TABLES} WHERE batch_no = (SELECT max(step) FROM steps)"

CAUGHT_UP_TABLES = f"""{_CATCH_UP_CTES}
SELECT * FROM {STORED_LINES}
UNION ALL
SELECT * REPLACE (
    batch_no + (SELECT coalesce(max(batch_no) + 1, 0) FROM {STORED_LINES}) AS batch_no)
FROM served
"""

VERSIONS_WITH_ROW_COUNTS = f"""{_STREAM_CTES}
SELECT step AS batch_no, cluster_no, center_quantity, center_price, weight,
    count(*) FILTER (prediction = cluster_no) AS cluster_rows,
    count(*) FILTER (target = 'home') AS home_rows,
    count(*) FILTER (target = 'other') AS other_rows
FROM versions LEFT JOIN served ON served.batch_no = step
WHERE step >= 0
GROUP BY step, cluster_no, center_quantity, center_price, weight
"""

REBUILT_TABLES = f"""
{_processor_ctes(f"SELECT *, 0::BIGINT AS batch_no FROM {PARSED_MESSAGES}")}
SELECT * FROM served
"""

TABLES_FROM_WORKBOOK = f"""{_WORKBOOK_LOAD_CTES}
SELECT row_id, target, {SALE}, country, prediction FROM served
"""
