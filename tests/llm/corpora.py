"""Small synthetic corpora and pure-Python reference helpers for operator tests."""

import random
import re
from collections import Counter

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

# Null and duplicate ids, duplicate rows, and null, empty, blank and special-character texts.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\x0b\x0c\r "),
    (None, "a text without an id that is long enough to have a few windows of its own"),
    (None, None),
    (9004, "twice the same row with enough words to be found again in the other one"),
    (9004, "twice the same row with enough words to be found again in the other one"),
    (9004, "and other words under that id"),
    (-5, "naïve 日本語 😀 no break \x00 nul"),
]


def create_df(spark, rows, **types):
    """Create a DataFrame from tuples, using the given column names and Arrow types."""
    columns = list(zip(*rows)) or [[]] * len(types)
    arrays = [pa.array(values, dtype) for values, dtype in zip(columns, types.values())]
    return spark.createDataFrame(pa.table(arrays, names=list(types)))


def documents(spark, rows):
    return create_df(spark, rows, doc_id="int64", text="string")


def with_conflicting_columns(df, *names):
    """Add columns whose names collide with an operator's internal columns."""
    return df.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in (*names, "row", "odd.name"))
    )


def read_table_rows(data_dir, table, *columns):
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet")
    return list(zip(*(arrow_table[name].to_pylist() for name in columns)))


def query_duckdb_rows(data_dir, table, sql):
    """Run a DuckDB query against one table and return the rows as a multiset of tuples."""
    with duckdb.connect() as connection:
        connection.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        return Counter(connection.execute(sql).fetchall())


def bag(df, *columns):
    """Collect a DataFrame's rows as a multiset of tuples."""
    return Counter(map(tuple, df.select(*columns or ["*"]).collect()))


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(rng, n_words, vocabulary=5000):
    syllables = "ba de fi go ku la me ni po ru sa té vi wo zü".split()
    word_ids = (rng.randrange(vocabulary) for _ in range(n_words))
    return " ".join(
        "".join(syllables[int(digit)] for digit in str(n)) for n in word_ids
    )


def generate_overlapping_docs(seed, n_docs=60, vocabulary=5000):
    """Generate documents from random words, spans of earlier documents and repeating patterns."""
    rng, texts = random.Random(seed), []
    for _ in range(n_docs):
        parts = []
        for _ in range(rng.randrange(1, 5)):
            selector = rng.random()
            if selector < 0.45 and texts:
                words = split_words(rng.choice(texts))
                start = rng.randrange(len(words))
                parts.append(" ".join(words[start : start + rng.randrange(1, 70)]))
            elif selector < 0.55:
                parts.append(
                    " ".join(
                        [generate_text(rng, rng.randrange(1, 4), 3)]
                        * rng.randrange(1, 50)
                    )
                )
            else:
                parts.append(generate_text(rng, rng.randrange(1, 60), vocabulary))
        texts.append(rng.choice([" ", "\n", "  \t"]).join(parts))
    return list(zip(rng.sample(range(10 * n_docs), n_docs), texts))
