"""Small test corpora with edge-case rows. All text is synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

# Syllables for three synthetic languages.
SYLLABLES = {
    "en": "th he an er in re on ed ing st ly wh".split(),
    "de": "sch ein ung ch ü ber keit zu ge tz pf ä".split(),
    "ru": "ст но то на ен ов ни ра во ко ы я".split(),
}

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
    row doc cell level draw probability sampled guess score lang_pred node digest kept count component lines deleted
    version pretoken length start offset sequence_id ids serial pool kind order role _term _terms fingerprint a.b
""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "\t \r\n",
    "12 34 !?",
    "a",
    "Ａ İ ǅ ß",
    "\U0001f600 x\x00y",
    "é e\u0301",
    "a\xa0b c",
]


def generate_text(rng: random.Random, n_words: int, language: str = "en") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def edited(rng: random.Random, text: str, n_words: int) -> str:
    words = text.split(" ")
    for index in rng.sample(range(len(words)), n_words):
        words[index] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def to_arrow_table(rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from (doc_id, text, lang, source) tuples; omitted trailing fields are null."""
    return pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)


def create_corpus_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame with at most three partitions and an extra column for each of ``CONFLICTING_COLUMNS``."""
    return (
        spark.createDataFrame(to_arrow_table(rows))
        .coalesce(3)
        .withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})
    )


def conflicting_columns_preserved(df: DataFrame) -> bool:
    """Check that the conflicting columns added by :func:`create_corpus_df` are all present and unchanged."""
    table = df.toArrow()
    return all(set(table[name].to_pylist()) == {name} for name in CONFLICTING_COLUMNS)


def write_documents(data_dir: Path, rows: Iterable[tuple]) -> str:
    table = to_arrow_table(rows)
    lengths = pa.array(
        [None if text is None else len(text) for text in table["text"].to_pylist()],
        pa.int64(),
    )
    pq.write_table(
        table.append_column("n_chars", lengths), data_dir / "documents.parquet"
    )
    return str(data_dir)


def read_documents(data_dir: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
