"""Small synthetic corpora with injected duplicates and edge cases every operator must handle."""

import random
from collections.abc import Iterable, Mapping
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.llm.tables import SCHEMAS
from tests.support import arrow_table, make_df

EDGE_CASE_TEXTS = [
    None,
    None,
    "",
    "",
    " \t\r\n\x0b\x0c",
    "word",
    "WORD",
    "two words",
    "\x00\x00 \x00",
    "12345 !!! ???",
    "no break em　wide\u0085next \x1c\x1f",
    "ÉCOLE école ß ẞ İ 😀 𝒳 日本語のテキスト",
    "a" * 1000,
    "ab " * 400,
]

# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMNS = (
    "start end spans bucket node root kept part others first score label host path good count "
    "content original payload shard block matches n_words n_removed step head body"
).split()


def random_text(seed: object, num_words: int) -> str:
    """Generate random text in which no word trigram is likely to repeat."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices("abcdefghé", k=rng.randint(2, 7))) for _ in range(num_words)
    )


def replace_words(text: str, num_replacements: int, seed: object) -> str:
    """Return ``text`` with ``num_replacements`` randomly chosen words replaced."""
    words = text.split(" ")
    rng = random.Random(str(seed))
    for i in rng.sample(range(len(words)), num_replacements):
        words[i] = f"x{rng.randrange(10**9)}"
    return " ".join(words)


def texts_with_duplicates() -> list[str | None]:
    """Build exact and near duplicates, shared passages of varying length, and in-document repeats."""
    base = random_text("base", 300)
    passage = random_text("passage", 80).split()
    texts = [base, base, base.replace(" ", " \n "), base.upper(), *EDGE_CASE_TEXTS]
    texts += [
        replace_words(base, num_replacements, num_replacements)
        for num_replacements in range(1, 12)
    ]
    texts += [
        f"{random_text(n, 30)} {' '.join(passage[:n])}\n{random_text(-n, 30)}"
        for n in range(15, 80, 2)
    ]
    texts += [f"{random_text('own', 45)} | {random_text('own', 45)}", "tick tock " * 90]
    texts += [f"{random_text('long', 60_000)} {' '.join(passage)}"]
    random.Random(1).shuffle(texts)
    return texts


def assign_doc_ids(texts: Iterable[str | None]) -> dict[int, str | None]:
    """Assign ascending, non-contiguous IDs, including negative ones and ones beyond 32 bits."""
    return {(i - 3) * 1_000_000_007: text for i, text in enumerate(texts)}


def documents(spark: SparkSession, texts: Mapping[int, str | None]) -> DataFrame:
    """Build an unordered, 3-partition DataFrame of ``doc_id``, ``text`` and conflicting columns."""
    rows = [{"doc_id": doc_id, "text": text} for doc_id, text in texts.items()]
    return with_conflicting_columns(
        make_df(spark, rows, "doc_id bigint, text string").repartition(3, "doc_id")
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("clash") for name in CONFLICTING_COLUMNS})


def stored(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()


def read_document_texts(data_dir: str) -> dict[int, str | None]:
    return dict(
        sorted((row["doc_id"], row["text"]) for row in stored(data_dir, "documents"))
    )


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write the corpus tables as Parquet. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)
