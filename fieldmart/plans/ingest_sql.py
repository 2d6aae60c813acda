"""DuckDB reference queries for integrity checks and production feed ingestion."""

from fieldmart.sources.schemas import PRODUCTION_MEASURES, SPECS, NATURAL_KEYS

_MEASURES = ", ".join(PRODUCTION_MEASURES)

_PARSED_MEASURES = ",".join(
    rf"""
           CASE WHEN regexp_full_match({name}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                THEN TRY_CAST(trim({name}, ' ') AS {data_type.simpleString()}) END AS {name}"""
    for name, data_type in PRODUCTION_MEASURES.items()
)

TYPED_FEED = rf"""
SELECT *, CASE WHEN prod_id IS NULL THEN 'missing_id'
               WHEN date IS NULL THEN 'bad_date'
               WHEN well_id IS NOT NULL AND well_id NOT IN (SELECT well_id FROM wells)
                   THEN 'unknown_well' END AS reject_reason
FROM (
    SELECT DISTINCT line_id, received_at, prod_id, well_id,
           CASE WHEN regexp_full_match(date, ' *\d\d\d\d-\d\d-\d\d *') AND date NOT LIKE '%0000-%'
                THEN TRY_CAST(trim(date, ' ') AS DATE) END AS date,
           {_PARSED_MEASURES}
    FROM production_feed
)
"""

LATEST_VERSIONS = f"""
SELECT prod_id, line_id, received_at, well_id, date, {_MEASURES}
FROM ({TYPED_FEED}) WHERE reject_reason IS NULL
QUALIFY row_number() OVER (PARTITION BY prod_id ORDER BY received_at DESC, line_id DESC) = 1
"""

MERGED_PRODUCTION = f"""
WITH winners AS ({LATEST_VERSIONS})
SELECT *, 'kept' AS outcome FROM production ANTI JOIN winners USING (prod_id)
UNION ALL
SELECT prod_id, well_id, date, {_MEASURES},
       CASE WHEN prod_id IN (SELECT prod_id FROM production) THEN 'updated' ELSE 'inserted' END
FROM winners
"""

REPORT_VERSIONS = f"""
SELECT prod_id, row_number() OVER report AS version, line_id, received_at AS valid_from,
       lead(received_at) OVER report AS valid_to, well_id, date, {_MEASURES}
FROM (FROM production UNION ALL BY NAME FROM ({TYPED_FEED}) WHERE reject_reason IS NULL)
WINDOW report AS (PARTITION BY prod_id ORDER BY received_at NULLS FIRST, line_id)
"""

CORRECTED_DAYS = f"""
WITH merged AS ({MERGED_PRODUCTION})
SELECT date, count(*) AS row_count, count(DISTINCT well_id) AS well_count,
       count(*) FILTER (outcome <> 'kept') AS feed_rows,
       feed_rows > 0 OR date IN (
           SELECT p.date FROM production p JOIN merged USING (prod_id) WHERE outcome = 'updated'
       ) AS rewritten
FROM merged GROUP BY date
"""


def _iter_constraint_checks():
    for table, spec in SPECS.items():
        if key := spec.primary_key:
            duplicate_keys_sql = (
                f"SELECT {key} FROM {table} GROUP BY {key} HAVING count(*) > 1"
            )
            yield table, key, "primary_key", f"{key} IS NULL OR {key} IN ({duplicate_keys_sql})"
        for column in spec.required:
            yield table, column, "not_null", f"{column} IS NULL"
        for column, parent_table in spec.foreign_keys.items():
            orphan_predicate = f"{column} IS NOT NULL AND {column} NOT IN (SELECT {column} FROM {parent_table})"
            yield table, column, "foreign_key", orphan_predicate


VIOLATION_COUNTS = "\nUNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, '{rule}' AS rule_name,
       count(*) AS violations FROM {table} WHERE {violation_predicate}"""
    for table, column, rule, violation_predicate in _iter_constraint_checks()
)


def _build_duplicate_count_sql(table: str, natural_key: tuple[str, ...]) -> str:
    non_pk_cols = f"* EXCLUDE ({SPECS[table].primary_key})"
    key_not_null = " AND ".join(f"{name} IS NOT NULL" for name in natural_key)
    return f"""
SELECT '{table}' AS table_name, coalesce(sum(n), 0)::BIGINT AS row_count,
       row_count - count(*) AS repeated_rows,
       row_count - (SELECT count(*) FROM (SELECT DISTINCT {non_pk_cols} FROM {table})) AS exact_copies,
       coalesce(max(n), 0) AS most_entries
FROM (
    SELECT count(*) AS n FROM {table} WHERE {key_not_null} GROUP BY {", ".join(natural_key)}
    UNION ALL
    SELECT n FROM (SELECT {non_pk_cols}, count(*) AS n FROM {table} WHERE NOT ({key_not_null}) GROUP BY ALL)
)"""


DUPLICATE_COUNTS = "\nUNION ALL".join(
    _build_duplicate_count_sql(*entry) for entry in NATURAL_KEYS.items()
)
