"""Synthetic text and corpus generators for tests."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import settings
from pyspark.sql import DataFrame, SparkSession

from farecraft.runtime import create_small_dataframe

deterministic_settings = settings(
    max_examples=300, deadline=None, database=None, derandomize=True
)


def words(seed: object, count: int, vocabulary: int = 5000) -> list[str]:
    """Generate random alphabetic words, deterministically for a given seed."""
    rng = random.Random(str(seed))
    digit_to_letter = str.maketrans("0123456789", "aeioubdkms")
    return [
        str(rng.randrange(vocabulary)).translate(digit_to_letter) for _ in range(count)
    ]


def prose(seed: object, count: int = 120) -> str:
    """Generate synthetic prose: sentences of random words mixed with stop words."""
    rng = random.Random(f"prose {seed}")
    stop_words = ["the", "of", "and", "to", "in", "a", "is", "it"]
    tokens = [
        rng.choice(stop_words) if rng.random() < 0.3 else word
        for word in words(seed, count)
    ]
    sentences = (" ".join(tokens[i : i + 11]) for i in range(0, count, 11))
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def make_toxic_text(
    seed: int, insults=("zorblat", "snivelwit", "grotling", "grotface")
) -> str:
    """Generate prose with four synthetic insults inserted at random positions."""
    rng = random.Random(seed)
    tokens = prose(seed).split()
    for _ in range(4):
        tokens.insert(rng.randrange(len(tokens)), rng.choice(insults))
    return " ".join(tokens)


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t \r\n",
    "!!! ... ???",
    "12345 67",
    "x",
    "nul\x00inside",
    "Ünïcödé İstanbul ΟΔΟΣ ǅ ß ﬁ é 😀👍🏽 你好，世界。    end",
    "<|endoftext|> and <s> and ▁marked",
    "y" * 20_000,
    "again " * 5000,
    prose("long", 60_000),
]


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a three-partition DataFrame of documents with sequential IDs starting at 0."""
    return create_small_dataframe(
        spark, enumerate(texts), "doc_id long, text string"
    ).repartition(3)


def collect_sorted(df: DataFrame, *columns: str) -> list:
    """Collect values in ``doc_id`` order: scalars for one column, tuples for several."""
    rows = df.sort("doc_id").select(*columns).collect()
    return [tuple(row) if len(columns) > 1 else row[0] for row in rows]


def _write_parquet(
    output_dir: Path, name: str, rows: list[tuple], **columns: pa.DataType
) -> None:
    records = [dict(zip(columns, row, strict=True)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, pa.schema(columns)),
        output_dir / f"{name}.parquet",
    )


def write_corpus(output_dir: Path, texts=(), labels=(), benchmark_items=()) -> str:
    """Write a corpus of (id, text) documents, (id, toxic) labels and (id, text) benchmark items."""
    string, int64 = pa.string(), pa.int64()
    rows = [
        (i, t, ("en", "xx", None)[n % 3], None, len(t or ""))
        for n, (i, t) in enumerate(texts)
    ]
    schema = {
        "doc_id": int64,
        "text": string,
        "lang": string,
        "source": string,
        "n_chars": int64,
    }
    _write_parquet(output_dir, "documents", rows, **schema)
    pages = [
        (i, i and f"http://a.example/{i}" or None, t and f"<p>{t}") for i, t in texts
    ]
    _write_parquet(output_dir, "pages", pages, page_id=int64, url=string, html=string)
    _write_parquet(output_dir, "labels", list(labels), doc_id=int64, toxic=pa.int32())
    _write_parquet(
        output_dir, "benchmark", list(benchmark_items), item_id=int64, text=string
    )
    return str(output_dir)


def write_edge_case_corpus(output_dir: Path) -> str:
    """Write a corpus with edge-case texts, null and extreme IDs, and duplicate IDs and rows."""
    texts = [*enumerate(EDGE_CASE_TEXTS), *((100 + i, prose(i)) for i in range(12))]
    texts += [
        (None, prose(0)),
        (None, prose(0)),
        (None, prose("nameless")),
        (None, None),
    ]
    texts += [(101, prose(1)), (101, prose(1)), (102, prose("same id", 900))]
    texts += [
        (102, prose("other", 900)),
        (-(2**63), prose(3)),
        (2**63 - 1, prose(4) + " More."),
    ]
    labels = [
        (0, 0),
        (1, 1),
        (100, 1),
        (100, 0),
        (101, None),
        (None, 1),
        (102, 0),
        (999, 1),
    ]
    labels += [(doc_id, 0) for doc_id in range(103, 112)]
    excerpt = " ".join(prose(5).split()[20:45])
    benchmark_items = [
        (1, excerpt),
        (1, excerpt),
        (10, excerpt),
        (None, "X"),
        (2, None),
        (3, "?!"),
    ]
    return write_corpus(output_dir, texts, labels, benchmark_items)
