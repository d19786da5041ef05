"""Word counts over a `line` column. Case and punctuation are kept, and nothing is normalised."""

from pyspark.sql import DataFrame

from millwatch.functions.literals import text

_ASCII_SPACE = r"[\t-\r ]"

# Matches Unicode whitespace and the four ASCII separators, but not the zero-width space.
_UNICODE_SPACE = r"[\t-\r\x1c-\x20\x85\p{Z}]"


def _count(lines: DataFrame, words_expr: str) -> DataFrame:
    return lines.selectExpr(f"explode({words_expr}) AS word").groupBy("word").count()


def _split_words_sql(delimiter_pattern: str) -> str:
    return f"array_remove(split(line, {text(delimiter_pattern)}), '')"


def count_words(lines: DataFrame) -> DataFrame:
    """Count words split on Unicode whitespace, ignoring empty tokens."""
    return _count(lines, _split_words_sql(_UNICODE_SPACE))


def count_ascii_fields(lines: DataFrame) -> DataFrame:
    """Count fields split on ASCII whitespace, matching `String.split` semantics.

    An empty line, or whitespace before the first word, yields one empty field. A whitespace-only
    line yields no fields.
    """
    empty_field_pattern = text(rf"\A(?:\z|{_ASCII_SPACE}++(?!\z))")
    empty_field_expr = f"if(line RLIKE {empty_field_pattern}, array(''), array())"
    return _count(
        lines, f"concat({empty_field_expr}, {_split_words_sql(_ASCII_SPACE)})"
    )
