"""Count words in text files and write the counts as sorted, tab-separated files."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from millwatch.sinks.files import write_counts
from millwatch.sources.files import read_text_lines


def write_word_counts(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    count_fn: Callable[[DataFrame], DataFrame],
) -> None:
    """Write word counts using a function from `operators.words`. `output_path` must not exist."""
    write_counts(count_fn(read_text_lines(spark, input_path)), output_path)
