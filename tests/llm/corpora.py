"""Small test corpora. All texts, addresses and numbers are synthetic."""

from __future__ import annotations

import re
from collections.abc import Iterable
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.frames import local_dataframe

SYLLABLES = {
    "north": "sk fj or vik en hal gr und ei strand by dal rud heim sen ny kv øy".split(),
    "south": "ma ri ção lu za no pe ão qui ta do ves cha mi gue ro bel nha".split(),
    "east": "ко ва ни ст ро ли да зе мо ры ша ту бе го ский пре ю ще".split(),
}
BOILERPLATE = "Subscribe to our newsletter for More"
# Column names that the operators use internally, plus some that need quoting.
INTERNAL_COLUMN_NAMES = (
    "row key lines words dropped node first stays hidden label part rank share place name count id vector ball "
    "threshold each _salt _pieces _key_hash _word _bits a.b `quoted`"
).split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str) -> str:
    return text.encode().lower().decode()


def random_text(rng: Random, num_words: int, language: str = "north") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def apply_random_edits(rng: Random, text: str, num_edits: int) -> str:
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = random_text(rng, 1)
    return " ".join(words)


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return local_dataframe(spark, enumerate(texts), "doc_id bigint, text string")


def with_clashing_columns(df: DataFrame, *further: str) -> DataFrame:
    return df.select(
        "*",
        *(
            F.lit(f"my {name}").alias(name)
            for name in (*INTERNAL_COLUMN_NAMES, *further)
        ),
    )


def assert_columns_passed_through(result: DataFrame) -> None:
    rows = result.collect()
    assert rows and all(
        row[name] == f"my {name}" for row in rows for name in INTERNAL_COLUMN_NAMES
    )
    assert len(set(result.columns)) == len(result.columns)


def edge_case_documents() -> list[dict]:
    """Build documents with nulls in every column, duplicate rows and IDs, and a very long text.

    A third of the rows share the same text.
    """
    rng = Random(0)
    duplicate_text = f"{random_text(rng, 80)} write to kim@example.org\n{BOILERPLATE}\nReleased under the MIT License."
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "\n\n",
        "123 456 !!",
        "One",
        "TWO words",
        "nbsp\xa0and\x1cother spaces\x85are\x00no breaks",
        f"  {BOILERPLATE.upper()}\t\r\n{BOILERPLATE}\n",
        "ÄRGER ÜBER ZWANZIG ZEICHEN\n" + "\U0001f3b5" * 19 + "\nexactly twenty chars",
        "ärger über zwanzig zeichen\n" + "\U0001f3b5" * 19 + "\nExactly Twenty Chars",
        "Ärger Über zwanzig Zeichen\n" + "\U0001f3b5" * 19 + "\nexactly twenty chars ",
        "MIT-license; mit license apache_LICENSE MİT license general\npublic license's émit license",
        "a b a b a b a b ### <p>|$%&*\nsame line\nsame line\nsame line \n \n ",
        "<|endoftext|> it's É ́a ΟΔΟΣ 1.2.3.4 +1 (555) 010-0199 4111 1111 1111 1111",
        "x" * 50_000,
        "\n".join(random_text(rng, 50) for _ in range(600)),
    ]
    rows = [(text, "north") for text in texts]
    for language in rng.choices(list(SYLLABLES), k=80):
        text = random_text(rng, rng.randint(3, 200), language)
        rows.append((text + rng.choice(["", f"\n{BOILERPLATE}"]), language))
    rows += [(duplicate_text, "north")] * 50
    documents = [
        {
            "doc_id": doc_id if doc_id % 29 else None,
            "text": text,
            "lang": language if doc_id % 13 else None,
            "source": rng.choice(["web", "web", "web", "Books", "books", "é", None]),
            "n_chars": text and len(text) or None,
        }
        for doc_id, (text, language) in enumerate(rows, start=-20)
    ]
    return [
        *documents,
        documents[30],
        documents[30],
        {**documents[31], "text": random_text(rng, 60)},
    ]


def edge_case_embeddings() -> list[dict]:
    rng = np.random.default_rng(0)
    base = rng.normal(size=8)
    vectors = [
        None,
        [],
        [0.0] * 8,
        [None, *base[1:]],
        [np.nan, *base[1:]],
        [np.inf, *base[1:]],
    ] * 2
    vectors += (
        [list(base[:7]), list(3 * base), list(-base)]
        + [list(base)] * 20
        + rng.normal(size=(30, 8)).tolist()
    )
    rows = [
        {"vec_id": vec_id, "embedding": vector} for vec_id, vector in enumerate(vectors)
    ]
    return [
        *rows,
        rows[-1],
        {"vec_id": None, "embedding": list(base)},
        {"vec_id": None, "embedding": [1.0]},
    ]


def write_tables(data_dir: Path, empty: bool = False) -> str:
    labels = [
        {"doc_id": row["doc_id"], "toxic": [0, 0, 1, None][i % 4]}
        for i, row in enumerate(edge_case_documents())
    ]
    string_fields = dict.fromkeys(("text", "lang", "source"), pa.string())
    tables = {
        "documents": (
            edge_case_documents(),
            {"doc_id": pa.int64(), **string_fields, "n_chars": pa.int64()},
        ),
        "labels": (labels, {"doc_id": pa.int64(), "toxic": pa.int32()}),
        "embeddings": (
            edge_case_embeddings(),
            {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())},
        ),
    }
    for name, (rows, schema) in tables.items():
        pq.write_table(
            pa.Table.from_pylist([] if empty else rows, pa.schema(schema)),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def read_rows(data_dir: str, table_name: str = "documents") -> list[dict]:
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()
