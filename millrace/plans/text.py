"""Queries over stored text: scans, sinks, tokenizers and word counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.records import pair_key, pair_value
from millrace.functions.text import Tokenizer, normalized_words, verbatim_words
from millrace.jobs.word_count import WordCountStore, count_words_in_folder
from millrace.operators import printed, words
from millrace.operators.partitioning import repartition_if_small
from millrace.plans.sql_parts import (
    FILE_LINES_CTE,
    NORMALIZED_TOKENS_EXPR,
    VERBATIM_TOKENS_EXPR,
    build_words_cte,
    build_lines_cte,
)
from millrace.plans.workspace import Workspace
from millrace.sinks.text import write_records, write_texts
from millrace.sources.files import read_lines
from millrace.sources.replay import MIN_DELIVERIES, split_by_range
from millrace.sources.tables import read_table
from millrace.storage import temporary_folder

_TOP_WORDS = 20


def text_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the bodies of ``text_files`` as text files and read them back, one row per line."""
    output_dir = Workspace(spark, "text-scan").output
    write_texts(read_table(spark, data_dir, "text_files"), "body", output_dir)
    return read_lines(spark, output_dir)


TEXT_SCAN_SQL = f"WITH {FILE_LINES_CTE} SELECT line FROM lines"


def text_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write ``sink_records`` as ``(key,value)`` lines and read the lines back."""
    workspace = Workspace(spark, "text-sink")
    records = read_table(spark, data_dir, "sink_records").select("record_key", "amount")
    write_records(records, workspace.output, set_aside=workspace.quarantine)
    return read_lines(spark, workspace.output)


TEXT_SINK_SQL = r"""
SELECT '(' || coalesce(record_key, 'null') || ','
           || coalesce(CAST(amount AS VARCHAR), 'null') || ')' AS line
FROM sink_records
WHERE record_key IS NULL OR NOT regexp_matches(record_key, '[\r\n]')"""


def tokenize_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize ``line_feed`` into lowercased words, each with a weight of 1 for aggregation."""
    return words.tokenize(read_table(spark, data_dir, "line_feed"), normalized_words)


TOKENIZE_NORMALIZED_SQL = f"""
WITH {build_words_cte(NORMALIZED_TOKENS_EXPR)} SELECT seq, pos, word, CAST(1 AS BIGINT) AS weight FROM words"""


def tokenize_verbatim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize ``line_feed`` into verbatim words, each with a weight of 1 for aggregation."""
    return words.tokenize(read_table(spark, data_dir, "line_feed"), verbatim_words)


TOKENIZE_VERBATIM_SQL = f"""
WITH {build_words_cte(VERBATIM_TOKENS_EXPR)} SELECT seq, pos, word, CAST(1 AS BIGINT) AS weight FROM words"""


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lowercased words in ``text_files`` with the file-based job and return the totals."""
    return _run_file_word_count(spark, data_dir, normalized_words)


WORD_COUNT_SQL = f"""
WITH {FILE_LINES_CTE}
SELECT word, count(*) AS total
FROM (SELECT unnest({NORMALIZED_TOKENS_EXPR}) AS word FROM lines) GROUP BY word"""


def word_count_verbatim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words as in ``word_count``, but preserve case and include empty tokens."""
    return _run_file_word_count(spark, data_dir, verbatim_words)


WORD_COUNT_VERBATIM_SQL = f"""
WITH {FILE_LINES_CTE}
SELECT word, count(*) AS total
FROM (SELECT unnest({VERBATIM_TOKENS_EXPR}) AS word FROM lines) GROUP BY word"""


def document_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lowercased words per language in the multi-line ``documents``."""
    documents = repartition_if_small(read_table(spark, data_dir, "documents"))
    return words.count_words(
        words.split_lines(documents, "text", keep=["lang"]), by=["lang"]
    )


DOCUMENT_WORD_COUNT_SQL = f"""
WITH {build_lines_cte("documents", "text", "lang")}
SELECT lang, word, count(*) AS total
FROM (SELECT lang, unnest({NORMALIZED_TOKENS_EXPR}) AS word FROM lines) GROUP BY ALL"""


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent words per folder in ``text_files``."""
    return words.get_top_words(_read_file_lines(spark, data_dir), "folder", _TOP_WORDS)


TOP_WORDS_SQL = f"""
WITH {FILE_LINES_CTE}, totals AS (
    SELECT folder, word, count(*) AS total
    FROM (SELECT folder, unnest({NORMALIZED_TOKENS_EXPR}) AS word FROM lines) GROUP BY ALL
)
SELECT folder,
       CAST(row_number() OVER (PARTITION BY folder ORDER BY total DESC, word) AS INTEGER) AS place,
       word, total
FROM totals QUALIFY place <= 20"""


def tokenizer_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find words with multiple case variants, where normalized and verbatim counts differ."""
    return words.find_case_variants(_read_file_lines(spark, data_dir))


TOKENIZER_DIFFERENCES_SQL = f"""
WITH {FILE_LINES_CTE}, counted AS (
    SELECT spelling, count(*) AS times
    FROM (SELECT unnest(string_split(line, ' ')) AS spelling FROM lines)
    WHERE spelling <> '' GROUP BY spelling
)
SELECT lower(spelling) AS word, count(*) AS spellings, CAST(sum(times) AS BIGINT) AS total,
       first(spelling ORDER BY times DESC, spelling) AS top_spelling, max(times) AS top_total
FROM counted GROUP BY 1 HAVING count(*) > 1"""


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct words per folder and overall, to size a streaming word count's state."""
    return words.estimate_vocabulary(_read_file_lines(spark, data_dir), "folder")


def word_count_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge ``text_files`` into stored totals in incremental batches ordered by ``modified_at``.

    The result counts the latest version of each file once.
    """
    files = read_table(spark, data_dir, "text_files")
    batch_index_col = split_by_range(
        files, F.unix_micros("modified_at"), MIN_DELIVERIES
    ).number
    store = WordCountStore(spark, Workspace(spark, "word-ledger").output)
    for batch_index in range(MIN_DELIVERIES):
        store.merge(files.filter(batch_index_col == batch_index))
    return store.totals.read()


WORD_COUNT_MERGE_SQL = f"""
WITH current AS (
    SELECT * FROM text_files
    QUALIFY row_number() OVER (
        PARTITION BY folder, file_name ORDER BY modified_at DESC, file_id DESC) = 1
), {build_lines_cte("current", "body", "folder")}
SELECT word, count(*) AS total
FROM (SELECT unnest({NORMALIZED_TOKENS_EXPR}) AS word FROM lines) GROUP BY word"""


def printed_totals_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the ``(key,total)`` lines of ``printed_lines`` to a table of latest totals."""
    workspace = Workspace(spark, "printed-totals")
    lines = read_table(spark, data_dir, "printed_lines")
    printed.find_malformed_lines(lines).write.parquet(workspace.quarantine)
    printed.get_latest_totals(lines).write.parquet(workspace.output)
    return spark.read.parquet(workspace.output)


PRINTED_TOTALS_LATEST_SQL = r"""
WITH split AS (
    SELECT job_id, line_no, string_split(line[2:-2], ',') AS parts
    FROM printed_lines WHERE starts_with(line, '(') AND ends_with(line, ')')
), pairs AS (
    SELECT job_id, array_to_string(parts[1:-2], ',') AS record_key, line_no,
           try_cast(parts[-1] AS BIGINT) AS total
    FROM split WHERE len(parts) > 1 AND regexp_full_match(parts[-1], '-?[0-9]+')
)
SELECT * FROM pairs WHERE total IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY job_id, record_key ORDER BY line_no DESC) = 1"""


def counter_output_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the counter output in ``printed_lines`` for values lost or duplicated in recovery."""
    return printed.audit_counters(read_table(spark, data_dir, "printed_lines"))


COUNTER_OUTPUT_AUDIT_SQL = """
WITH numbers AS (
    SELECT DISTINCT job_id, line_no, lane, try_cast(line AS BIGINT) AS number
    FROM printed_lines WHERE regexp_full_match(line, '[0-9]{1,18}')
)
SELECT job_id, lane, count(*) AS printed, max(number) + 1 AS next_value,
       printed - count(DISTINCT number) AS repeats,
       next_value - count(DISTINCT number) AS missing,
       repeats = 0 AND missing = 0 AS exactly_once
FROM numbers GROUP BY job_id, lane"""


def _read_file_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return words.split_lines(
        read_table(spark, data_dir, "text_files"), "body", keep=["folder"]
    )


def _run_file_word_count(
    spark: SparkSession, data_dir: str, tokenizer: Tokenizer
) -> DataFrame:
    output_dir = Workspace(spark, "word-count").output
    with temporary_folder(spark, "texts") as temp_dir:
        write_texts(
            read_table(spark, data_dir, "text_files"), "body", f"{temp_dir}/files"
        )
        count_words_in_folder(spark, f"{temp_dir}/files", output_dir, tokenizer)
    line = F.col("line")
    return read_lines(spark, output_dir).select(
        pair_key(line).alias("word"), pair_value(line).alias("total")
    )
