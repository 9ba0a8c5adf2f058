"""Word and character statistics over lines of plain-text files.

Input: a ``text_lines`` table (line_id, file_name, line_no, value), one row per
line, as produced by :func:`quarry.sources.files.scan_text_files`. Three
tokenisers are offered because line-based jobs historically disagreed:

* single-space split dropping trailing empty tokens (``word_count_lines``),
* single-space split keeping every empty token (``word_count_lower``),
* split on runs of Unicode white space, empties dropped (everything else).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import (
    UNICODE_SPACE_RUN,
    bare_words,
    code_points,
    count_matching_ends as matching_ends_expr,
    first_tokens_contain,
    jvm_space_tokens,
    sql_space_tokens,
    tail_pattern_count as tail_pattern_expr,
    whitespace_tokens,
)
from quarry.operators.ranking import global_rank, top_k, top_k_per_group
from quarry.operators.wordcount import approx_top_tokens, char_counts, count_tokens, merge_case_counts
from quarry.session import fresh_path, table

TOP_WORDS_K = 20
TOP_WORDS_PER_FILE_K = 5
EARLY_WORD = "the"
EARLY_WINDOW = 4
# Counters kept by the frequent-items sketch; its count error stays below
# about 3.5 / 16384 of all tokens, under the 0.1% the report promises.
APPROX_TRACKED = 16384
# Line numbers that one row of the word index covers.
INDEX_BLOCK = 1 << 16


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "text_lines")


def word_count_lines(spark: SparkSession, root: str) -> DataFrame:
    """Case-sensitive word count, split on single spaces, trailing empties dropped."""
    lines = _lines(spark, root).select("value")
    return count_tokens(lines, jvm_space_tokens("value"))


def word_count_text_files(spark: SparkSession, path: str) -> DataFrame:
    """``word_count_lines`` over plain-text files read one row per line."""
    from quarry.sources.files import scan_text_files

    return count_tokens(scan_text_files(spark, path), jvm_space_tokens("value"))


def word_count_lower(spark: SparkSession, root: str) -> DataFrame:
    """Lowercased word count, split on every single space, all empty tokens kept."""
    lines = _lines(spark, root).select("value")
    return count_tokens(lines, sql_space_tokens("value"))


def merge_case_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Fold the case-sensitive counts of ``word_count_lines`` into lowercase words."""
    return merge_case_counts(word_count_lines(spark, root))


def word_frequencies(spark: SparkSession, root: str) -> DataFrame:
    """Lowercase whitespace-token frequencies: (word, n)."""
    lines = _lines(spark, root).select("value")
    return count_tokens(lines, whitespace_tokens("value", lowercase=True))


def word_frequency_sorted(spark: SparkSession, root: str) -> DataFrame:
    """Full frequency table with each word's position in code-point order."""
    return global_rank(word_frequencies(spark, root), [F.col("word")]).select("word", "n", "rank")


def top_words(spark: SparkSession, root: str, k: int = TOP_WORDS_K) -> DataFrame:
    """The k commonest words; ties by word descending."""
    ranked = top_k(word_frequencies(spark, root), [F.desc("n"), F.desc("word")], k)
    return ranked.select("rank", "word", "n")


def top_words_per_file(spark: SparkSession, root: str, k: int = TOP_WORDS_PER_FILE_K) -> DataFrame:
    """The k commonest words of each file; ties by word descending."""
    lines = _lines(spark, root).select("file_name", "value")
    counts = count_tokens(lines, whitespace_tokens("value", lowercase=True), by=["file_name"])
    ranked = top_k_per_group(counts, ["file_name"], [F.desc("n"), F.desc("word")], k)
    return ranked.select("file_name", "rank", "word", "n")


def approx_top_words(spark: SparkSession, root: str, k: int = TOP_WORDS_K) -> DataFrame:
    """Approximate k commonest words from a bounded-memory frequent-items sketch."""
    lines = _lines(spark, root).select("value")
    approx = approx_top_tokens(lines, whitespace_tokens("value", lowercase=True), k, APPROX_TRACKED)
    return top_k(approx, [F.desc("n"), F.desc("word")], k).select("rank", "word", "n")


def char_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Count of every lowercased character, white space and punctuation included."""
    lines = _lines(spark, root).select("value")
    return char_counts(lines, F.lower("value"))


def tail_pattern_count(spark: SparkSession, root: str) -> DataFrame:
    """Per line: earlier occurrences of its final two characters."""
    chars = _lines(spark, root).select("line_id", code_points("value").alias("chars"))
    return chars.select("line_id", tail_pattern_expr("chars").alias("n"))


def count_matching_ends(spark: SparkSession, root: str) -> DataFrame:
    """Per line: tokens of two or more characters starting and ending alike."""
    return _lines(spark, root).select("line_id", matching_ends_expr(whitespace_tokens("value")).alias("n"))


def occurs_early(spark: SparkSession, root: str, value: str = EARLY_WORD,
                 window: int = EARLY_WINDOW) -> DataFrame:
    """Per line: whether ``value`` is among its first ``window`` tokens."""
    tokens = whitespace_tokens("value")
    return _lines(spark, root).select("line_id", first_tokens_contain(tokens, value, window).alias("has_the"))


def sort_by_last_element(spark: SparkSession, root: str) -> DataFrame:
    """Files ranked by the token count of their last line, then by name.

    The last line is found with ``max_by`` (a partial aggregate), so even a
    file holding most of the lines costs one small buffer per map task.
    """
    lines = _lines(spark, root).select("file_name", "line_no", F.size(whitespace_tokens("value")).alias("c"))
    last = lines.groupBy("file_name").agg(F.max_by("c", "line_no").cast("int").alias("last_count"))
    ranked = global_rank(last, [F.col("last_count"), F.col("file_name")])
    return ranked.select("file_name", "last_count", "rank")


def write_word_index(lines: DataFrame, path: str, block_lines: int = INDEX_BLOCK) -> DataFrame:
    """Write a search index of ``lines`` (file_name, line_no, value) to the new folder ``path`` and return it.

    It holds (word, file_name, block, line_nos, n): the lines of a file on
    which a word stands, ascending, and how often it occurs there. A row covers
    ``block_lines`` line numbers, so the commonest word of the longest file is
    spread over many rows. Files are in word order: a search for a few words,
    such as ``index.where("word = 'sea'")``, skips nearly all of them.
    """
    words = lines.select("file_name", "line_no", F.floor(F.col("line_no") / block_lines).alias("block"),
                         F.explode(bare_words("value")).alias("word"))
    index = words.groupBy("word", "file_name", "block").agg(
        F.array_sort(F.collect_set("line_no")).alias("line_nos"), F.count(F.lit(1)).alias("n"))
    index.repartitionByRange("word", "file_name", "block").sortWithinPartitions("word", "file_name", "block").write.parquet(path)
    return lines.sparkSession.read.parquet(path)


def word_index(spark: SparkSession, root: str) -> DataFrame:
    """For every word and file, the numbers of the lines where it stands and its occurrences, from a stored index."""
    index = write_word_index(_lines(spark, root), fresh_path(spark, "word-index"))
    return index.groupBy("word", "file_name").agg(
        F.array_sort(F.flatten(F.collect_list("line_nos"))).alias("line_nos"), F.sum("n").alias("n"))


# Reference SQL (DuckDB) for the jobs above, over a view named text_lines.
_WS = UNICODE_SPACE_RUN
_WS_TOKENS = f"list_filter(regexp_split_to_array(lower(value), '{_WS}'), lambda x: x <> '')"
_WS_TOKENS_CASED = f"list_filter(regexp_split_to_array(value, '{_WS}'), lambda x: x <> '')"

WORD_COUNT_LINES_SQL = """
SELECT word, count(*)::BIGINT AS n FROM (
  SELECT unnest(CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(value, ' '), ' ') END) AS word
  FROM text_lines) GROUP BY word
"""

WORD_COUNT_LOWER_SQL = """
SELECT word, count(*)::BIGINT AS n FROM (
  SELECT unnest(string_split(lower(value), ' ')) AS word FROM text_lines) GROUP BY word
"""

MERGE_CASE_COUNTS_SQL = f"""
SELECT lower(word) AS word, sum(n)::BIGINT AS n FROM ({WORD_COUNT_LINES_SQL}) GROUP BY lower(word)
"""

_WORD_FREQ_SQL = f"""
SELECT word, count(*)::BIGINT AS n FROM (SELECT unnest({_WS_TOKENS}) AS word FROM text_lines) GROUP BY word
"""

WORD_FREQUENCIES_SQL = _WORD_FREQ_SQL

WORD_FREQUENCY_SORTED_SQL = f"""
SELECT word, n, (row_number() OVER (ORDER BY word))::INTEGER AS rank FROM ({_WORD_FREQ_SQL})
"""

TOP_WORDS_SQL = f"""
SELECT (row_number() OVER (ORDER BY n DESC, word DESC))::INTEGER AS rank, word, n
FROM ({_WORD_FREQ_SQL}) ORDER BY n DESC, word DESC LIMIT {TOP_WORDS_K}
"""

TOP_WORDS_PER_FILE_SQL = f"""
SELECT file_name, rank, word, n FROM (
  SELECT file_name, word, n,
         (row_number() OVER (PARTITION BY file_name ORDER BY n DESC, word DESC))::INTEGER AS rank
  FROM (SELECT file_name, word, count(*)::BIGINT AS n
        FROM (SELECT file_name, unnest({_WS_TOKENS}) AS word FROM text_lines) GROUP BY file_name, word))
WHERE rank <= {TOP_WORDS_PER_FILE_K}
"""

CHAR_FREQUENCY_SQL = """
SELECT ch, count(*)::BIGINT AS n FROM (
  SELECT unnest(regexp_extract_all(lower(value), '(?s).')) AS ch FROM text_lines) GROUP BY ch
"""

TAIL_PATTERN_COUNT_SQL = """
SELECT line_id, (CASE WHEN length(value) < 3 THEN 0 ELSE
  len(list_filter(range(1, length(value) - 1),
                  lambda i: substring(value, i, 2) = substring(value, length(value) - 1, 2))) END)::INTEGER AS n
FROM text_lines
"""

COUNT_MATCHING_ENDS_SQL = f"""
SELECT line_id, len(list_filter({_WS_TOKENS_CASED},
  lambda t: length(t) >= 2 AND left(t, 1) = right(t, 1)))::INTEGER AS n
FROM text_lines
"""

OCCURS_EARLY_SQL = f"""
SELECT line_id, coalesce(list_contains(({_WS_TOKENS_CASED})[1:{EARLY_WINDOW}], '{EARLY_WORD}'), false) AS has_the
FROM text_lines
"""

SORT_BY_LAST_ELEMENT_SQL = f"""
WITH per_line AS (SELECT file_name, line_no, len({_WS_TOKENS_CASED}) AS c FROM text_lines),
     per_file AS (SELECT file_name, arg_max(c, line_no)::INTEGER AS last_count FROM per_line GROUP BY file_name)
SELECT file_name, last_count, (row_number() OVER (ORDER BY last_count, file_name))::INTEGER AS rank FROM per_file
"""

WORD_INDEX_SQL = rf"""
SELECT word, file_name, coalesce(list_sort(list(DISTINCT line_no) FILTER (WHERE line_no IS NOT NULL)), []) AS line_nos, count(*)::BIGINT AS n
FROM (SELECT file_name, line_no, regexp_replace(unnest({_WS_TOKENS}), '^[\pP\pS]+|[\pP\pS]+$', '', 'g') AS word FROM text_lines)
WHERE word <> '' GROUP BY word, file_name
"""
