"""Common table expressions (CTEs) shared by several SQL queries."""

from __future__ import annotations

NORMALIZED_TOKENS_EXPR = (
    "list_filter(string_split(lower(line), ' '), lambda piece: piece <> '')"
)
VERBATIM_TOKENS_EXPR = """
    CASE WHEN line <> '' AND rtrim(line, ' ') = '' THEN []
         ELSE string_split(rtrim(line, ' '), ' ') END"""

PARSED_LINES_CTE = """
fields AS (
    SELECT *, string_split(rtrim(line, ' '), ' ') AS field FROM event_lines
), read AS (
    SELECT *, field[2] AS key,
           CASE WHEN regexp_full_match(field[1], '[+-]?[0-9]+')
                THEN try_cast(field[1] AS BIGINT) END AS ms
    FROM fields
), parsed AS (
    SELECT seq, received_at, sender_id,
           CASE WHEN ms IS NULL THEN 'bad_timestamp'
                WHEN key IS NULL THEN 'no_key' ELSE 'ok' END AS status,
           CASE WHEN key IS NOT NULL THEN ms END AS ts_ms,
           CASE WHEN ms IS NOT NULL THEN key END AS event_key
    FROM read
)"""

# Join conditions under which event `e` fires window `w`.
DELAY_FIRE_CONDITION = "e.ts_ms >= w.window_end_ms + 3000"
MARKER_FIRE_CONDITION = "e.event_key IN ('a', 'b') AND e.ts_ms >= w.window_end_ms - 1"

VALID_READINGS_CTE = """
usable AS (
    SELECT *, row_number() OVER (PARTITION BY key_id ORDER BY seq) AS n
    FROM readings WHERE key_id IS NOT NULL AND amount IS NOT NULL
)"""

PAIR_AVERAGES_CTE = f"""{VALID_READINGS_CTE},
averages AS (
    SELECT b.seq, b.key_id, b.n // 2 - 1 AS group_no, (a.amount + b.amount) // 2 AS average
    FROM usable a JOIN usable b ON a.key_id = b.key_id AND a.n + 1 = b.n
    WHERE b.n % 2 = 0
)"""


def pmod(value: str, divisor: int | str) -> str:
    """Return SQL for the non-negative remainder of ``value`` divided by ``divisor``."""
    return f"((({value}) % {divisor} + {divisor}) % {divisor})"


def floor_to_multiple(value: str, step: int | str) -> str:
    """Return SQL that rounds ``value`` down to a multiple of ``step``."""
    return f"(({value}) - {pmod(value, step)})"


def to_epoch_ms(timestamp: str) -> str:
    return f"({floor_to_multiple(f'epoch_us({timestamp})', 1000)} // 1000)"


def build_lines_cte(table: str, text_col: str, keep_col: str) -> str:
    """Build the ``lines`` CTE: one row per line of ``text_col``, retaining ``keep_col``."""
    return rf"""
pieces AS (
    SELECT {keep_col}, unnest(string_split(regexp_replace({text_col}, '\n$', ''), chr(10))) AS piece
    FROM {table} WHERE {text_col} <> ''
), lines AS (
    SELECT {keep_col}, regexp_replace(piece, '\r$', '') AS line FROM pieces
)"""


FILE_LINES_CTE = build_lines_cte("text_files", "body", "folder")


def build_words_cte(tokens_expr: str) -> str:
    """Build the ``words`` CTE: one row per word occurrence in ``line_feed``."""
    return f"""
words AS (
    SELECT seq, received_at, unnest(tokens) AS word,
           CAST(generate_subscripts(tokens, 1) - 1 AS INTEGER) AS pos
    FROM (SELECT *, {tokens_expr} AS tokens FROM line_feed)
)"""


def build_arrivals_cte(table: str) -> str:
    """Build the ``arrivals`` CTE: valid events from ``table`` with their ten-second windows."""
    return f"""
arrivals AS (
    SELECT *, {to_epoch_ms("received_at")} AS received_ms,
           {floor_to_multiple("ts_ms", 10000)} AS window_start_ms,
           {floor_to_multiple("ts_ms", 10000)} + 10000 AS window_end_ms
    FROM {table} WHERE ts_ms IS NOT NULL AND event_key IS NOT NULL
)"""


def build_replay_cte(table: str, fire_condition: str = DELAY_FIRE_CONDITION) -> str:
    """Build the CTEs ``replayed`` (arrivals with ``fire_seq``) and ``fired`` (emitted counts)."""
    return f"""{build_arrivals_cte(table)},
firings AS (
    SELECT w.window_end_ms, min(e.seq) AS fire_seq
    FROM (SELECT DISTINCT window_end_ms FROM arrivals) w JOIN arrivals e ON {fire_condition}
    GROUP BY ALL
), {FIRED_WINDOWS_CTE}"""


FIRED_WINDOWS_CTE = """
replayed AS (
    SELECT * FROM arrivals LEFT JOIN firings USING (window_end_ms)
), fired AS (
    SELECT window_start_ms, window_end_ms, event_key, count(*) AS event_count, fire_seq
    FROM replayed WHERE seq <= fire_seq GROUP BY ALL
)"""


def build_periodic_watermark_cte(table: str) -> str:
    """Build the CTEs ``ticks`` (watermark before/after each tick) and ``fired`` (emitted counts)."""
    return f"""{build_arrivals_cte(table)},
ticking AS (
    SELECT *, {floor_to_multiple("received_ms", 200)} AS tick FROM arrivals
), ticks AS (
    SELECT tick, max(seq) AS last_seq,
           greatest(max(max(ts_ms)) OVER (ORDER BY tick), 0) - 3001 AS after_ms,
           greatest(max(max(ts_ms)) OVER (
               ORDER BY tick ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ), 0) - 3001 AS before_ms
    FROM ticking GROUP BY tick
), firings AS (
    SELECT window_end_ms, arg_min(last_seq, tick) AS fire_seq
    FROM (SELECT DISTINCT window_end_ms FROM arrivals) JOIN ticks ON after_ms >= window_end_ms - 1
    GROUP BY ALL
), fired AS (
    SELECT window_start_ms, window_end_ms, event_key, count(*) AS event_count, fire_seq
    FROM ticking JOIN ticks USING (tick) JOIN firings USING (window_end_ms)
    WHERE before_ms < window_end_ms - 1 GROUP BY ALL
)"""
