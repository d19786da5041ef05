"""Small test corpora. All texts are synthetic."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    block bucket copies count found id key listed lot position row score size slice start weight
""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "  leading and trailing  \n",
    "12 34.5 -- ... !!!",
    "it's we'll 'S x'll ''s  's",
    "a  b  　 c\u0085 \nd   e   f\x1c  g\x00 h",
    "é ́ J̌ İstanbul ΟΔΟΣ Straße ﬁn",
    "日本語の文章です。 한국어 문장  हिन्दी  🙂 🙂",
    "a<|endoftext|>b  <|endoftext|> <|ENDOFTEXT|> <|startoftext|> <|endoftext",
    "~ a~ ~b ~~ ~",
    "x" * 5000,
    "ab " * 3000,
]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def random_words(seed, length, vocab_size=5000):
    """Generate a reproducible list of random words."""
    rng = random.Random(seed)
    digits_to_letters = str.maketrans("0123456789", "abcdefghij")
    return [
        f"w{rng.randrange(vocab_size)}".translate(digits_to_letters)
        for _ in range(length)
    ]


def table(rows):
    """Build an Arrow table from `(doc_id, text[, lang[, source]])` tuples."""
    full_rows = [
        (*row, *("en", "web")[len(row) - 2 :], row[1] and len(row[1]) or 0)
        for row in rows
    ]
    return pa.Table.from_pylist(
        [dict(zip(SCHEMA.names, row)) for row in full_rows], SCHEMA
    )


def frame(spark, rows):
    """Build a multi-partition DataFrame with extra columns to expose column name collisions."""
    extra_columns = {
        name: F.create_map(F.lit(name), F.lit(1)) for name in CONFLICTING_COLUMN_NAMES
    }
    return spark.createDataFrame(table(rows)).repartition(3).withColumns(extra_columns)


def read_rows(directory, table_name="documents"):
    return pq.read_table(f"{directory}/{table_name}.parquet").to_pylist()


def read_texts(directory):
    return {row["doc_id"]: row["text"] for row in read_rows(directory)}


def collect_by_id(df, *columns):
    rows = df.collect()
    rows_by_id = {
        row.doc_id: tuple(row[name] for name in columns) if columns else row
        for row in rows
    }
    assert len(rows_by_id) == len(rows)
    return rows_by_id
