"""Word counts over text files."""

from pyspark.sql import DataFrame, SparkSession

from millwatch.jobs.words import write_word_counts
from millwatch.operators.words import count_ascii_fields, count_words
from millwatch.sinks.files import write_lines
from millwatch.sources.captures import read_table
from millwatch.sources.files import read_counts, read_text_lines
from millwatch.storage.scratch import new_scratch_path


def restore_text_files(spark: SparkSession, capture: str) -> str:
    """Write the captured lines to text files with LF line endings and return their directory."""
    output_dir = new_scratch_path(spark)
    lines_df = read_table(spark, capture, "text_lines").selectExpr(
        r"replace(replace(line_text, '\r\n', '\n'), '\r', '\n') AS line"
    )
    write_lines(lines_df, output_dir)
    return output_dir


def word_count(spark: SparkSession, capture: str) -> DataFrame:
    """Count the occurrences of each word, splitting on Unicode whitespace."""
    return count_words(read_text_lines(spark, restore_text_files(spark, capture)))


WORD_COUNT_SQL = r"""
SELECT word, count(*) AS count
FROM (
    SELECT unnest(regexp_split_to_array(line_text,
        '[\t-\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]'
    )) AS word
    FROM text_lines
)
WHERE word <> '' GROUP BY 1
"""


def word_count_regex(spark: SparkSession, capture: str) -> DataFrame:
    """Count tokens split on ASCII whitespace, write the counts as sorted TSV and read them back."""
    output_dir = new_scratch_path(spark)
    write_word_counts(
        spark, restore_text_files(spark, capture), output_dir, count_ascii_fields
    )
    return read_counts(spark, output_dir)


WORD_COUNT_REGEX_SQL = r"""
WITH lines AS (
    SELECT unnest(regexp_split_to_array(line_text, '\r\n|\r|\n')) AS line FROM text_lines
),
words AS (
    SELECT unnest(regexp_extract_all(line, '[^\t-\r ]+')) AS word FROM lines
    UNION ALL SELECT '' FROM lines WHERE line = '' OR regexp_matches(line, '^[\t-\r ]+[^\t-\r ]')
)
SELECT word, count(*) AS count FROM words GROUP BY 1
"""
