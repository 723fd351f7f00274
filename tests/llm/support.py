"""Helpers for building and reading small test corpora. All texts are synthetic."""

import random
import re
import zlib
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import create_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {
    "aa": "ka lo mi ten sur va po ne dri as ol te".split(),
    "bb": "schü ber gen ung zwi rät eich pf dor üm kal tz".split(),
    "cc": "ра но ви ст ко ли да ум же пе ты ор".split(),
}
# Edge cases for splitting text into words, lines and characters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "Two  WORDS\n",
    "É é\u00a0nbsp\u2003em\u0085next\x1cfile İ ß",
    "😀 😀 😀 😀 😀\r\n😀 😀",
    "nul\0inside <|endoftext|> it's  \n\n  they'll   go ",
    "a b c a b c a b\na b c a b c a b\n\n\na b c a b c a b",
]


def generate_text(
    seed: int, num_words: int, lang: str = "aa", per_line: int = 15
) -> str:
    """Generate lines of random words, each line ending in a full stop."""
    rng = random.Random(f"{lang}{seed}")
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[i : i + per_line]).capitalize() + "."
        for i in range(0, num_words, per_line)
    )


def create_documents_df(spark: SparkSession, texts) -> DataFrame:
    """Create a documents DataFrame from texts (assigned IDs starting at 0) or from row tuples."""
    return create_df(
        spark,
        DOCUMENTS_SCHEMA,
        [
            text if isinstance(text, tuple) else (i, text)
            for i, text in enumerate(texts)
        ],
    )


def collect_by_doc_id(result: DataFrame | pa.Table) -> dict:
    """Collect rows into a dict keyed by ``doc_id``, which must be unique."""
    rows = (result if isinstance(result, pa.Table) else result.toArrow()).to_pylist()
    assert len(rows) == len({row["doc_id"] for row in rows})
    return {row["doc_id"]: row for row in rows}


def stored(corpus_dir, table_name: str = "documents") -> dict:
    """Read a Parquet table from the corpus and return its rows keyed by ``doc_id``."""
    return collect_by_doc_id(pq.read_table(Path(corpus_dir, f"{table_name}.parquet")))


def tokenize_words(text: str | None, *, lower: bool = False) -> list[str]:
    """Split text on ASCII whitespace, optionally lowercasing ASCII letters."""
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        (text or "").encode().lower().decode() if lower else text or "",
    )


def get_fold(doc_id: int, num_folds: int) -> int:
    """Return a document's fold index, based on the CRC32 of its ID."""
    return zlib.crc32(str(doc_id).encode()) % num_folds


def write_corpus(
    corpus_dir: Path, rows, labels=(), benchmark=(), extra_columns=()
) -> str:
    """Write the corpus as Parquet, padding short rows with nulls and adding any ``extra_columns`` a table lacks."""
    long_type, string_type = pa.int64(), pa.string()
    tables = {
        "documents": (
            rows,
            {
                "doc_id": long_type,
                "text": string_type,
                "lang": string_type,
                "source": string_type,
                "n_chars": long_type,
            },
        ),
        "labels": (
            labels,
            {"doc_id": long_type, "quality": long_type, "toxic": long_type},
        ),
        "benchmark": (benchmark, {"item_id": long_type, "text": string_type}),
    }
    for name, (table_rows, columns) in tables.items():
        table = pa.Table.from_pylist(
            [dict(zip(columns, row)) for row in table_rows], pa.schema(columns)
        )
        for column in (column for column in extra_columns if column not in columns):
            table = table.append_column(
                column, pa.array([column] * len(table), string_type)
            )
        pq.write_table(table, corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


def query_corpus(corpus_dir, sql: str) -> dict:
    """Run a DuckDB query on the corpus documents and return the rows keyed by ``doc_id``."""
    with duckdb.connect() as connection:
        connection.read_parquet(str(Path(corpus_dir, "documents.parquet"))).to_view(
            "documents"
        )
        return collect_by_doc_id(connection.sql(sql).to_arrow_table())
