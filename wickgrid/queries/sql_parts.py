"""DuckDB SQL fragments used to build the queries' SQL statements. They share no logic with the Spark code."""

from __future__ import annotations

TRADES = """(SELECT DISTINCT symbol, ts, deal_id, price FROM trades
    WHERE symbol IS NOT NULL AND ts IS NOT NULL AND isfinite(price))"""

SIZED_TRADES = """(SELECT symbol, ts, deal_id, price, volume, coalesce(bool_or(side = 'B'), false) AS is_buy FROM trades
    WHERE symbol IS NOT NULL AND ts IS NOT NULL AND isfinite(price) AND volume > 0 GROUP BY ALL)"""

ARCHIVED_CANDLES = """(SELECT DISTINCT symbol, moment, open_price AS open, high_price AS high, low_price AS low,
        close_price AS close
    FROM candle_archive
    WHERE isfinite(open_price) AND isfinite(high_price) AND isfinite(low_price) AND isfinite(close_price))"""

NUMBERED_ARCHIVED_CANDLES = f"(SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY moment) AS n FROM {ARCHIVED_CANDLES})"

CLOSE = "last(price ORDER BY ts, deal_id, price)"
OHLC = f"first(price ORDER BY ts, deal_id, price) AS open, max(price) AS high, min(price) AS low, {CLOSE} AS close"
IN_SESSION = "hour(ts) >= 10 AND hour(ts) < 23"
IN_DEFAULT_DATES = "ts >= '1900-01-01' AND ts < '2020-01-01'"

PARSED_TRADE_LINES = r"""(
    WITH headers AS (
        SELECT file_name, [if(name = '#SYMBOL', 'SYMBOL', name) FOR name IN string_split(line, ',')] AS names
        FROM trade_lines WHERE line_no = 1),
    fields AS (
        SELECT *, string_split(line, ',') AS parts,
            list_sort([name FOR name IN names IF name IN ('SYMBOL', 'MOMENT', 'PRICE_DEAL', 'ID_DEAL')])
                = ['ID_DEAL', 'MOMENT', 'PRICE_DEAL', 'SYMBOL'] AS header_ok,
            parts[list_position(names, 'SYMBOL')] AS symbol, parts[list_position(names, 'MOMENT')] AS moment_text,
            parts[list_position(names, 'PRICE_DEAL')] AS price_text, parts[list_position(names, 'ID_DEAL')] AS id_text,
            try_strptime(moment_text, '%Y%m%d%H%M%S%g')::TIMESTAMP AS ts
        FROM trade_lines JOIN headers USING (file_name))
    SELECT file_name, line_no, line, header_ok, symbol, ts,
        try_cast(id_text AS BIGINT) AS deal_id, try_cast(price_text AS DOUBLE) AS price,
        CASE WHEN regexp_full_match(line, '[ \t]*') THEN 'blank'
            WHEN NOT header_ok THEN 'bad_header'
            WHEN line_no = 1 THEN 'header'
            WHEN len(parts) != len(names) THEN 'field_count'
            WHEN symbol = '' THEN 'empty_symbol'
            WHEN strftime(ts, '%Y%m%d%H%M%S%g') IS DISTINCT FROM moment_text OR year(ts) < 1 THEN 'bad_moment'
            WHEN NOT regexp_full_match(price_text, '-?[0-9]+(\.[0-9]+)?') THEN 'bad_price'
            WHEN NOT regexp_full_match(id_text, '[0-9]{1,18}') THEN 'bad_id'
            ELSE 'good' END AS verdict
    FROM fields)"""

FILE_TRADES = f"(SELECT symbol, ts, deal_id, price FROM {PARSED_TRADE_LINES} WHERE verdict = 'good')"

CLEAN_CELLS = """(SELECT matrix, i, j, sum(v) AS v FROM matrix_cells
    WHERE i IS NOT NULL AND j IS NOT NULL AND isfinite(v) GROUP BY ALL)"""

LATEST_UPDATES = """(SELECT matrix, i, j, coalesce(v, 0) AS v, update_id
    FROM cell_updates WHERE v IS NULL OR isfinite(v)
    QUALIFY row_number() OVER (PARTITION BY matrix, i, j ORDER BY issued DESC, update_id DESC) = 1)"""

UPDATED_CELLS = f"""(SELECT matrix, i, j, coalesce(u.v, c.v) AS v, update_id
    FROM {CLEAN_CELLS} c FULL JOIN {LATEST_UPDATES} u USING (matrix, i, j))"""

PARSED_CELL_LINES = r"""(
    SELECT folder, file_name, line_no, is_cell, if(is_cell, parts[1], NULL) AS tag,
        if(is_cell, try_cast(parts[2] AS BIGINT), NULL) AS i, if(is_cell, try_cast(parts[3] AS BIGINT), NULL) AS j,
        if(is_cell, try_cast(parts[4] AS DOUBLE), NULL) AS v
    FROM (
        SELECT *, regexp_split_to_array(line, '[ \t]+') AS parts,
            coalesce(parts[1] != '' AND regexp_full_match(parts[2], '[+-]?[0-9]{1,18}')
                AND regexp_full_match(parts[3], '[+-]?[0-9]{1,18}')
                AND regexp_full_match(parts[4], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                AND isfinite(try_cast(parts[4] AS DOUBLE)), false) AS is_cell
        FROM matrix_lines WHERE NOT regexp_full_match(line, '[ \t]*')))"""


def interval_start(width_ms: int | str, ts_col: str = "ts") -> str:
    """Return SQL that floors a timestamp to the start of its interval, with intervals aligned to midnight."""
    day_start = f"{ts_col}::DATE::TIMESTAMP"
    return f"({day_start} + to_milliseconds((epoch_us({ts_col}) - epoch_us({day_start})) // 1000 // {width_ms} * {width_ms}))"


def candles(width_ms: int, condition: str = "true", source: str = TRADES) -> str:
    """Return SQL that aggregates the trades matching ``condition`` into candles."""
    return f"(SELECT symbol, {interval_start(width_ms)} AS moment, {OHLC} FROM {source} WHERE {condition} GROUP BY ALL)"


def format_decimal(value: str, scale: int) -> str:
    """Return SQL that formats a double to ``scale`` decimals, rounding half away from zero and keeping the sign."""
    return f"(if(signbit({value}), '-', '') || round(abs({value})::VARCHAR::DECIMAL(38, 20), {scale})::VARCHAR)"


def format_candle_fields(source: str) -> str:
    """Return SQL that formats candles as the six text fields of a candle file."""
    prices = ", ".join(
        f"{format_decimal(name, 1)} AS {name}"
        for name in ("open", "high", "low", "close")
    )
    return f"(SELECT symbol, strftime(moment, '%Y%m%d%H%M%S%g') AS moment, {prices} FROM {source})"


def format_cell_line(tag: str, scale: int) -> str:
    """Return SQL that formats cell ``i, j, v`` as a line of a data file."""
    return f"concat_ws(chr(9), '{tag}', i, j, {format_decimal('v', scale)})"


def matrix(name: str, source: str = CLEAN_CELLS) -> str:
    """Return SQL that selects the cleaned cells of the named matrix."""
    return f"(SELECT i, j, v FROM {source} WHERE matrix = '{name}')"


def product(left: str, right: str, threshold: float = 1e-9) -> str:
    """Return SQL that multiplies two matrices, keeping cells whose absolute value exceeds ``threshold``."""
    return f"""(SELECT a.i, b.j, sum(a.v * b.v) AS v FROM {left} a JOIN {right} b ON a.j = b.i
        GROUP BY ALL HAVING abs(sum(a.v * b.v)) > {threshold})"""
