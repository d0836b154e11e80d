"""Reference DuckDB SQL that the tests use to validate the upload queries."""

from tallyrun.sales.sql import COLUMNS, build_transaction_ctes

DATA_LINES_CTE = (
    "data_lines AS (SELECT * FROM upload_lines WHERE line_no > 1 AND line_text <> '')"
)

_CSV_LINE_PATTERN = ",".join(['("(?:[^"]|"")*"|[^,"]*)'] * 8)
_RAW_FIELDS = ", ".join(
    f"regexp_extract(line_text, '^{_CSV_LINE_PATTERN}$', {n})" for n in range(1, 9)
)

SPLIT_LINES_CTE = f"""{DATA_LINES_CTE},
split_lines AS (
    SELECT upload_id, line_no,
        CASE WHEN regexp_full_match(line_text, '{_CSV_LINE_PATTERN}') THEN list_transform(
            [{_RAW_FIELDS}],
            lambda raw: nullif(if(raw LIKE '"%', replace(raw[2:-2], '""', '"'), raw), '')
        ) END AS fields
    FROM data_lines
)"""

PARSED_LINES_CTE = rf"""{SPLIT_LINES_CTE},
typed_lines AS (
    SELECT upload_id, line_no, fields,
        TRY_CAST(regexp_extract(fields[1], '^-?[0-9]+$') AS BIGINT) AS user_id,
        TRY_CAST(regexp_extract(fields[2], '^-?[0-9]+$') AS BIGINT) AS product_id,
        TRY_CAST(regexp_extract(fields[3], '^-?[0-9]+$') AS INTEGER) AS quantity,
        TRY_CAST(regexp_extract(fields[4], '^-?[0-9]+(\.[0-9]+)?$') AS DOUBLE) AS price,
        TRY_CAST(regexp_extract(fields[5], '^-?[0-9]+(\.[0-9]+)?$') AS DOUBLE) AS discount,
        fields[6] AS category, fields[7] AS payment_method, fields[8] AS region
    FROM split_lines
),
valid_lines AS (
    SELECT upload_id, line_no, {COLUMNS}
    FROM typed_lines
    WHERE list_count(fields[1:5]) = len(
        list_filter([user_id, product_id, quantity, price, discount], lambda n: isfinite(n)))
)"""

INGESTED_LINES = f"""
WITH {PARSED_LINES_CTE}
SELECT upload_id, line_no,
    CASE WHEN fields IS NULL THEN 'bad_fields'
        WHEN valid_lines.line_no IS NULL THEN 'bad_number' ELSE 'ok' END AS status,
    {COLUMNS}
FROM split_lines LEFT JOIN valid_lines USING (upload_id, line_no)
"""

CSV_COLUMN_TYPES = rf"""
WITH {SPLIT_LINES_CTE},
texts AS (
    SELECT upload_id, unnest(string_split('{COLUMNS}', ', ')) AS column_name, unnest(fields) AS text
    FROM split_lines
    WHERE fields IS NOT NULL
)
SELECT upload_id, column_name,
    CASE count(text)
        WHEN 0 THEN 'string'
        WHEN count(TRY_CAST(regexp_extract(text, '^-?[0-9]+$') AS INTEGER)) THEN 'int'
        WHEN count(TRY_CAST(regexp_extract(text, '^-?[0-9]+$') AS BIGINT)) THEN 'bigint'
        WHEN count(*) FILTER (regexp_full_match(text, '-?[0-9]+(\.[0-9]+)?')) THEN 'double'
        ELSE 'string'
    END AS inferred_type,
    count(text) AS filled_fields
FROM texts
GROUP BY upload_id, column_name
"""

UPLOAD_ROW_COUNT_CHECK = """
WITH arrived AS (
    SELECT upload_id, count(*) FILTER (line_no > 1 AND line_text <> '') AS n
    FROM upload_lines
    GROUP BY upload_id
)
SELECT upload_id, target_path, declared_rows,
    coalesce(n, 0) AS loaded_rows,
    declared_rows - loaded_rows AS missing_rows,
    CASE WHEN uploads.upload_id IS NULL THEN 'unlisted' WHEN declared_rows IS NULL THEN 'undeclared'
        WHEN missing_rows > 0 THEN 'short' WHEN missing_rows < 0 THEN 'long' ELSE 'ok' END AS status
FROM uploads FULL JOIN arrived USING (upload_id)
"""

_LATEST_UPLOAD_PER_PATH = """QUALIFY row_number() OVER (
        PARTITION BY target_path ORDER BY uploaded_at DESC, upload_id DESC) = 1"""

PUBLISHED_LINES = f"""
WITH {DATA_LINES_CTE},
published AS (
    SELECT * FROM uploads
    WHERE declared_rows = (SELECT count(*) FROM data_lines WHERE upload_id = uploads.upload_id)
    {_LATEST_UPLOAD_PER_PATH}
)
SELECT target_path, line_no, upload_id, line_text FROM published JOIN data_lines USING (upload_id)
"""

UPLOADED_REVENUE = f"""
WITH {PARSED_LINES_CTE}, {build_transaction_ctes("valid_lines")}
SELECT category, region, tier, count(*) AS tx_count, sum(revenue)::DOUBLE AS total_revenue
FROM kept LEFT JOIN category_meta USING (category)
WHERE upload_id IN (SELECT upload_id FROM uploads {_LATEST_UPLOAD_PER_PATH})
GROUP BY category, region, tier
"""
