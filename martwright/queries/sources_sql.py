"""DuckDB SQL for landed files and exchange rates."""

from martwright.queries.values_sql import number, null_if_missing

LAKE_CATALOG = r"""
    WITH named AS (
        SELECT *, regexp_extract(
            string_split(path, '/')[-1], '(?s)^([^.].*)\.(csv|json|parquet)$', ['stem', 'ending']
        ) AS file
        FROM lake_files
    )
    SELECT file.stem AS table_name, file_id, path, file.ending AS file_format,
           count(*) OVER (PARTITION BY file.stem) - 1 AS shadowed_files
    FROM named
    WHERE file.stem <> ''
    QUALIFY row_number() OVER (
        PARTITION BY file.stem ORDER BY file.ending DESC, landed_at DESC, file_id DESC
    ) = 1
"""

FALLBACK_RATES = """
    SELECT currency_code, rate::DOUBLE AS rate_to_usd, true AS is_fallback
    FROM (
        VALUES ('USD', 1.0), ('EGP', 48.65), ('EUR', 0.92), ('GBP', 0.79), ('SAR', 3.75),
               ('AED', 3.67)
    ) AS built_in(currency_code, rate)
"""

RATE_HISTORY = f"""
    WITH bodies AS (
        SELECT *, CASE WHEN http_status < 400 AND json_valid(body) THEN body END::JSON
                  -> '$.conversion_rates' AS rates
        FROM rate_payloads
    ),
    entries AS (
        SELECT fetch_id, fetched_at, unnest(json_keys(rates)) AS currency_code,
               unnest(json_extract_string(rates, '$.*')) AS text,
               generate_subscripts(json_keys(rates), 1) AS position
        FROM bodies
        WHERE json_type(rates) = 'OBJECT'
    )
    SELECT fetch_id, fetched_at, currency_code, {number("text")} AS rate_to_usd,
           false AS is_fallback
    FROM entries
    QUALIFY position = max(position) OVER (PARTITION BY fetch_id, currency_code)
    UNION ALL
    SELECT fetch_id, fetched_at,
           unnest((SELECT list(rate) FROM ({FALLBACK_RATES}) rate), recursive := true)
    FROM rate_payloads ANTI JOIN entries USING (fetch_id)
"""

LATEST_RATES = f"""
    SELECT currency_code, rate_to_usd, is_fallback
    FROM ({RATE_HISTORY})
    WHERE fetch_id = (SELECT arg_max(fetch_id, (fetched_at, fetch_id)) FROM rate_payloads)
    UNION ALL
    SELECT * FROM ({FALLBACK_RATES}) WHERE NOT EXISTS (FROM rate_payloads)
"""

EXCHANGE_RATES = f"""
    SELECT * FROM ({LATEST_RATES})
    WHERE {null_if_missing("currency_code")} IS NOT NULL AND rate_to_usd IS NOT NULL
"""
