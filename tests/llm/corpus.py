"""Small test corpora. All texts, languages and hosts are synthetic."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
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

# Syllables for four synthetic languages.
SYLLABLES = {
    "ka": ("ka", "ri", "to", "mu", "sen", "ya", "ko", "na"),
    "el": ("el", "dor", "ith", "wen", "lo", "thi", "an", "mir"),
    "zu": ("zü", "grö", "bach", "pf", "stei", "ung", "ächt", "ko"),
    "ж": ("жа", "ро", "ми", "ско", "ну", "ель", "да", "пи"),
}

# Column names that the operators use internally or return, for testing name collisions.
CLASHING_NAMES = (
    "host site salt record _record word bits count pages place hash content rank node home"
    " score labels ids length lane row draw version kept n_words n_lines n_tokens statistics"
    " host_key host_record quality ambiguous perplexity a.b"
).split()

ODD_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "one",
    "12 34 !?",
    "nul\x00byte and hard spaces\u0085",
    "😀 中文 İstanbul ΣΊΣΥΦΟΣ",
    "x" * 30_000,
)


def generate_prose(seed: int, num_words: int = 80, language: str = "ka") -> str:
    """Generate random sentences. The output is deterministic for the given arguments."""
    rng = random.Random(f"{seed} {language}")
    words = [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]
    sentences = [
        " ".join(words[i : i + 10]).capitalize() + "." for i in range(0, num_words, 10)
    ]
    return " ".join(sentences)


def replace_words(text: str, positions: Iterable[int], suffix: object = "") -> str:
    """Replace the words at ``positions`` in ``text`` with placeholders ending in ``suffix``."""
    words = text.split()
    for position in positions:
        words[position] = f"edit{position}x{suffix}"
    return " ".join(words)


def make_documents_table(rows: Iterable[Sequence]) -> pa.Table:
    """Create a ``documents`` Arrow table from ``(doc_id, text[, lang[, source]])`` rows."""
    records = [
        {"lang": "ka", "source": "site"} | dict(zip(SCHEMA.names, row)) for row in rows
    ]
    records_with_length = [row | {"n_chars": len(row["text"] or "")} for row in records]
    return pa.Table.from_pylist(records_with_length, SCHEMA)


def make_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a ``documents`` DataFrame with up to three partitions.

    Adds a map column and one extra column for each of ``CLASHING_NAMES``.
    """
    docs = spark.createDataFrame(make_documents_table(rows)).coalesce(3)
    extra_columns = dict.fromkeys(CLASHING_NAMES, F.lit("extra"))
    return docs.withColumns(
        extra_columns | {"tags": F.create_map(F.lit("kind"), F.lit("page"))}
    )


def collect_by_id(df: DataFrame) -> dict[int, Row]:
    return {row["doc_id"]: row for row in df.collect()}


def assert_extra_columns_preserved(row: Row, *overwritten_columns: str) -> None:
    for name in set(CLASHING_NAMES) - set(overwritten_columns):
        assert row[name] == "extra", name
