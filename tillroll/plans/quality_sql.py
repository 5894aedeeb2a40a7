"""DuckDB SQL equivalents of ``quality``."""

from tillroll.plans.inputs_sql import (
    HISTORY,
    IS_COMPLETE,
    KEY,
    fill_defaults_sql,
    label,
    parse_time_sql,
    percent_sql,
    deduplicate_sql,
)

# The data lines of the CSV exports, each split into a list of unquoted fields.
CSV_FIELDS = r"""(
    SELECT file_name, line_no, [
        nullif(CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '\"', '"') ELSE field END, '')
        FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"\\]|\\.)*"|[^,]*),', 1)] AS fields
    FROM order_csv_lines
    WHERE regexp_matches(line_text, '[^ \t]')
    QUALIFY line_no > min(line_no) OVER (PARTITION BY file_name))"""

_TRIMMED_PRICE = r"regexp_replace(fields[7], '^[ \t-\r]+|[ \t-\r]+$', '', 'g')"
_HEX_FLOAT_PATTERN = (
    r"'([+-]?)0[xX]([[:xdigit:]]*)\.?([[:xdigit:]]*)[pP]([+-]?\d+)[fFdD]?'"
)
_SIGN, _WHOLE, _FRACTION, _POWER = (
    f"regexp_extract(fields[7], {_HEX_FLOAT_PATTERN}, {group})" for group in range(1, 5)
)
CSV_PRICE = rf"""
    CASE
        WHEN fields[7] IN ('Inf', '-Inf') THEN try_cast(fields[7] AS DOUBLE)
        WHEN regexp_full_match({_TRIMMED_PRICE}, '[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[fFdD]?|NaN|Infinity)')
            THEN try_cast(rtrim({_TRIMMED_PRICE}, 'fFdD') AS DOUBLE)
        WHEN regexp_full_match({_TRIMMED_PRICE}, {_HEX_FLOAT_PATTERN})
            THEN ({_SIGN} || '1')::DOUBLE * try_cast('0x' || {_WHOLE} || {_FRACTION} AS UBIGINT)
                * pow(2, {_POWER}::INT - 4 * length({_FRACTION}))
    END"""

RAW_ROW_COUNT = "SELECT 'raw' AS label, count(*) AS n_rows FROM order_lines"

NULL_PROFILE = f"""
    SELECT column_name, null_count, {percent_sql("null_count", "(SELECT count(*) FROM order_lines)", 2)} AS null_pct
    FROM (SELECT count(*) - count(COLUMNS(*)) AS "\\0" FROM order_lines)
    UNPIVOT (null_count FOR column_name IN (COLUMNS(*)))
    ORDER BY null_pct DESC, column_name"""

NULL_ROWS = "SELECT * FROM order_lines WHERE user_id IS NULL"

MISSING_REPORT = f"""
    SELECT count(*) FILTER (NOT {IS_COMPLETE}) AS removed, count(*) FILTER ({IS_COMPLETE}) AS remaining
    FROM order_lines"""

DEDUP_REPORT = f"""
    SELECT *, n_before - n_after AS removed, {percent_sql("(n_before - n_after)", "n_before", 2)} AS removed_pct
    FROM (SELECT
        (SELECT count(*) FROM order_lines WHERE {IS_COMPLETE}) AS n_before,
        (SELECT count(*) FROM {deduplicate_sql("order_lines")}) AS n_after)"""

STAGE_FUNNEL = f"""
    SELECT 1 AS step, 'raw' AS stage, count(*) AS n_rows FROM order_lines
    UNION ALL SELECT 2, 'after_missing', count(*) FROM order_lines WHERE {IS_COMPLETE}
    UNION ALL SELECT 3, 'after_dedup', count(*) FROM {deduplicate_sql("order_lines")}
    UNION ALL SELECT 4, 'clean', count(*) FROM {HISTORY}"""

MONTHLY_QUALITY_REPORT = f"""
    SELECT strftime({parse_time_sql("raw_time")}, '%Y-%m') AS year_month,
        count(*) FILTER (step = 1) AS n_raw,
        count(*) FILTER (step = 2) AS n_after_missing,
        count(*) FILTER (step = 3) AS n_after_dedup,
        count(*) FILTER (step = 4) AS n_clean,
        count(*) FILTER (brand = 'unknown') AS n_unknown_brand,
        count(*) FILTER (category = 'unknown') AS n_unknown_category
    FROM (
        SELECT 4 AS step, raw_time, brand, category FROM {HISTORY}
        UNION ALL SELECT 3, event_time, NULL, NULL FROM {deduplicate_sql("order_lines")}
        UNION ALL SELECT 2, event_time, NULL, NULL FROM order_lines WHERE {IS_COMPLETE}
        UNION ALL SELECT 1, event_time, NULL, NULL FROM order_lines)
    GROUP BY 1"""

DUPLICATE_CONFLICTS = f"""
    SELECT {KEY}, count(*) AS n_copies, count(DISTINCT (category_id, category_code, brand, price)) AS n_versions,
        min(price) AS min_price, max(price) AS max_price
    FROM {fill_defaults_sql("order_lines")} WHERE {IS_COMPLETE}
    GROUP BY {KEY} HAVING n_versions > 1"""

LABEL_SPELLINGS = f"""
    SELECT feature, {label("spelling")} AS label, count(*) AS n_spellings, sum(n)::BIGINT AS n_rows,
        first(spelling ORDER BY n DESC, spelling) AS top_spelling
    FROM (
        SELECT 'brand' AS feature, brand AS spelling, count(*) AS n FROM order_lines GROUP BY 2
        UNION ALL SELECT 'category', category_code, count(*) FROM order_lines GROUP BY 2)
    WHERE spelling IS NOT NULL
    GROUP BY 1, 2 HAVING count(*) > 1"""

QUARANTINE_REJECTED_LINES = f"""
    SELECT {KEY}, price,
        CASE
            WHEN price IS NULL OR isnan(price) THEN 'missing_price'
            WHEN user_id IS NULL THEN 'missing_user'
            WHEN row_number() OVER (PARTITION BY {KEY}, {IS_COMPLETE} ORDER BY price DESC) > 1 THEN 'duplicate'
            WHEN price <= 0 THEN 'price_not_positive'
        END AS reason
    FROM order_lines QUALIFY reason IS NOT NULL"""

CSV_MALFORMED_LINES = f"""
    SELECT file_name, line_no, len(fields)::INT AS n_fields,
        CASE
            WHEN len(fields) < 8 THEN 'too_few_fields'
            WHEN len(fields) > 8 THEN 'too_many_fields'
            WHEN fields[7] IS NOT NULL AND ({CSV_PRICE}) IS NULL THEN 'bad_price'
        END AS problem
    FROM {CSV_FIELDS} WHERE problem IS NOT NULL"""
