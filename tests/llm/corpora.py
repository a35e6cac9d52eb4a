"""Small synthetic corpora for tests."""

import random
from collections import Counter

import pyarrow as pa

SCHEMA = pa.schema(
    [("doc_id", pa.int64()), ("text", pa.string()), ("source", pa.string())]
)

# Names that collide with the operators' output and intermediate columns, plus one containing a dot.
CONFLICTING_COLUMNS = (
    "text_key document count kept copies size hash slice position keep_runs spans places seed "
    "digest fingerprint label fold start length ids _salt a.b"
).split()


def prose(seed, words, vocabulary=5000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(words))


def edge_case_rows():
    """Return rows covering nulls, empty and very long texts, duplicate rows and duplicate ids."""
    shared_text = prose("shared", 70)
    return [
        (1, None, "a"),
        (2, "", "a"),
        (3, " \t\r\n\x0b\x0c", None),
        (None, None, None),
        (None, shared_text, "b"),
        (None, prose("unnamed", 9), "b"),
        (4, shared_text, "b"),
        (5, shared_text, "b"),
        (5, shared_text, "b"),
        (6, prose("one", 30), "c"),
        (6, prose("other", 30), "c"),
        (-(2**63), "Größe\u00a0ÉTÉ 中文 🙂\u2003 \x00 \x1c end", "é"),
        (2**63 - 1, f"{prose('long', 60_000)}\n{shared_text}", "c"),
        (7, "x" * 20_000, "a"),
    ]


def create_documents_df(spark, rows, partitions=3):
    """Create a DataFrame from (doc_id, text[, source]) tuples, adding ``CONFLICTING_COLUMNS``."""
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(name, pa.array(["extra"] * len(rows), pa.string()))
    return spark.createDataFrame(table).repartition(partitions)


def collect_row_counts(df, *cols):
    """Collect the selected columns into a Counter of row tuples."""
    table = df.select(*cols).toArrow()
    return Counter(zip(*(values.to_pylist() for values in table.columns)))
