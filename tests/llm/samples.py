"""Helpers for building small test corpora, including edge cases that every operator must handle."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu va wé xi yo zü".split()

# Column names that the operators also use, for testing name collisions.
CONFLICTING_COLUMNS = (
    "start end count row spans words kept rank symbol anomaly n_words keep pos col line group "
    "bucket tile signature ids length offset kind value word score n_removed item_id host rule"
).split()


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def random_text(seed: int, n_words: int, line_words: int = 0) -> str:
    """Generate random words, with a line break after every ``line_words`` words."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    step = line_words or max(n_words, 1)
    return "\n".join(" ".join(words[i : i + step]) for i in range(0, n_words, step))


def replace_words(text: str, *positions: int, mark: str = "edit") -> str:
    """Return the text with the words at the given positions replaced."""
    words = text.split(" ")
    for position in positions:
        words[position] = f"{mark}{position}"
    return " ".join(words)


def assign_doc_ids(
    texts: Iterable[str | None], start_id: int = 0
) -> dict[int, str | None]:
    return dict(enumerate(texts, start_id))


def with_edge_case_texts(texts: dict[int, str | None]) -> dict[int, str | None]:
    """Add null, empty, blank and special-character texts with negative and very large IDs."""
    edge_cases = [
        None,
        "",
        " \t\n\x0b\x0c\r ",
        "\n",
        "one",
        "nul\x00 no\u00a0break 😀 İ\u2028end\r\n",
    ]
    return (
        texts
        | assign_doc_ids(edge_cases, -len(edge_cases))
        | assign_doc_ids(edge_cases, 2**62)
    )


def documents(spark: SparkSession, texts: dict[int, str | None]) -> DataFrame:
    return make_df(spark, "doc_id long, text string", texts.items())


def make_dirty_documents(
    spark: SparkSession, texts: dict[int, str | None]
) -> DataFrame:
    """Build a documents DataFrame with duplicate rows, null IDs and conflicting column names."""
    records = list(texts.items())
    records += [
        *records[:3],
        (records[0][0], None),
        (None, records[0][1]),
        (None, None),
    ]
    random.Random(0).shuffle(records)
    docs = make_df(spark, "doc_id long, text string", records).repartition(3)
    return docs.withColumns(
        {name: F.lit(None).cast("string") for name in CONFLICTING_COLUMNS}
    )


def collect_by_id(df: DataFrame, *columns: str) -> dict[int, tuple]:
    """Collect ``columns`` into a dict keyed by ``doc_id``, asserting one row per document."""
    records = df.select("doc_id", *columns).collect()
    assert len({row[0] for row in records}) == len(records)
    return {row[0]: tuple(row[1:]) for row in records}
