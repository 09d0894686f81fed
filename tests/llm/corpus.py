"""Synthetic corpus data for the tests, with helpers to write tables and tokenize text."""

from __future__ import annotations

import random
import re
import zlib
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clickloom import llm
from clickloom.llm.tables import SCHEMAS
from clickloom.sources.memory import create_local_df

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu é".split()

# Name-like string literals in the operators, covering every name an input column could collide with.
INTERNAL_COLUMN_NAMES = {
    name
    for module in Path(llm.__file__).parent.glob("*.py")
    for name in re.findall(r'"([a-z_]+)"', module.read_text())
}


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return split_words((text or "").encode().lower().decode())


def fold_of(doc_id: int | None) -> int | None:
    return None if doc_id is None else zlib.crc32(str(doc_id).encode()) % 5


def generate_text(seed: int, n_words: int = 80) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def create_documents_df(spark, texts):
    """Create a documents DataFrame from an id-to-text mapping, or from texts numbered from 0."""
    rows = texts.items() if isinstance(texts, dict) else enumerate(texts)
    return create_local_df(spark, rows, "doc_id long, text string")


def with_clashing_columns(df):
    extra_cols = sorted(INTERNAL_COLUMN_NAMES - set(df.columns))
    return df.withColumns(
        {name: lit("extra") for name in [*extra_cols, "dotted.name", "range_"]}
    )


def build_edge_case_corpus() -> dict[str, list[tuple]]:
    """Build tables with nulls in every column, empty and very long texts, ties and duplicates."""
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "One",
        "ÀB\xa0c  Ab d \x1c 😀 <#>",
        "same line\nsame line\n\n \n \nsame line\r\nsame line",
        "x" * 30_000,
        generate_text(0, 60_000),
        "spam and eggs " * 40,
        *(generate_text(seed) for seed in [*range(1, 20), 1, 1]),
        f"{generate_text(20)} {generate_text(99, 20)}",
    ]
    sources = ["b", "a", None, "É", ""]
    documents = [(n, text, "en", sources[n % 5], 1) for n, text in enumerate(texts)]
    documents += [documents[12]] * 2 + [(12, generate_text(30), None, "a", None)]
    documents += [(None, generate_text(31), None, None, None), (None,) * 5]
    documents += [(-(2**63), generate_text(32), "", "b", 0)]
    labels = [(n, int(n % 4 > 0), int(n % 5 == 0)) for n in range(25)]
    labels += [
        (None, 1, 1),
        (3, 0, 1),
        (26, None, None),
        (27, 7, -1),
        (9, 1, 0),
        (999, 0, 1),
    ]
    article = f"<article><p>{generate_text(1)}</p></article>"
    pages = [(0, None, None), (1, "u", ""), (None, "u", article), (2, "u", article)] * 2
    chats = [
        (1, 0, "user", "Hello."),
        (1, 1, None, "> Hello.\nHi."),
        (1, 1, "user", None),
    ]
    chats += [
        chats[0],
        (None, None, None, None),
        (None, 3, "user", ""),
        (2, 0, "user", texts[7]),
    ]
    return {
        "documents": documents,
        "labels": labels,
        "benchmark": [
            (None, generate_text(99, 20)),
            (1, None),
            (2, ""),
            (3, "One"),
            (3, "One"),
        ],
        "pages": [*pages, (3, "u", f"<p>{texts[7]}"), (4, "u", "<" * 9999)],
        "conversations": chats,
    }


def write_corpus(folder: Path, tables: dict[str, list[tuple]], n_files: int = 1) -> str:
    """Write every corpus table as Parquet. Those missing from ``tables`` are written empty."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        (folder / f"{name}.parquet").mkdir(parents=True)
        for part in range(n_files):
            rows = [
                dict(zip(schema.names, row))
                for row in tables.get(name, [])[part::n_files]
            ]
            path = folder / f"{name}.parquet" / f"part-{part}.parquet"
            pq.write_table(pa.Table.from_pylist(rows, schema), path)
    return str(folder)
