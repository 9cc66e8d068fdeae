"""Small test corpora. All texts, words and addresses are synthetic."""

import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = "ka lo mi ru té sa no vi ba do ge hu ße ny pa qe".split()
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Names that collide with operators' internal or output columns, plus some that need quoting.
CLASHING_COLUMNS = (
    "row",
    "key",
    "node",
    "row_key",
    "document",
    "size",
    "part",
    "kept",
    "Shard",
    "gaps",
    "_piece",
    "a.b c",
)


def words(seed: object, n: int) -> list[str]:
    rng = random.Random(str(seed))
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(n)]


def random_text(seed: object, n: int) -> str:
    rng = random.Random(str(seed))
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ". ", ".\n"]) for word in words(seed, n)
    ).strip()


def apply_random_edits(original: list[str], seed: object, n_edits: int) -> str:
    rng = random.Random(str(seed))
    edited = list(original)
    for i in range(n_edits):
        edited[rng.randrange(len(edited))] = f"edit{seed}x{i}"
    return " ".join(edited)


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c"),
    (9004, "One"),
    (9005, "ÉCOLE école\u00a0glued \x00 \x1c 漢字 🙂 <|endoftext|>\n\n  it's"),
    (9006, "x" * 3_000),
    (9007, random_text("long", 6_000)),
    (9008, random_text("repeated row", 70)),
    (9008, random_text("repeated row", 70)),
    (9009, random_text("shared id", 60)),
    (9009, random_text("the same id again", 60)),
    (None, random_text("no id", 60)),
    (None, None),
    (-(1 << 63), random_text("smallest id", 30)),
    ((1 << 63) - 1, random_text("largest id", 30)),
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(2)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(lit(f"own {name}").alias(name) for name in CLASHING_COLUMNS)
    )


def as_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    return sort_rows(map(tuple, df.select(*columns).collect()))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
