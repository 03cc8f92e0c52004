"""Builders for test documents. All texts and languages are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

SYLLABLES = {
    "aa": "ka lo mi na po ru sa te".split(),
    "bb": "sch ung ver ie tz keit ö ber".split(),
    "cc": "eau oi è ment ç aux ré que".split(),
    "dd": "жи во ст ка ры ле до му".split(),
}
_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)


def prose(seed: int, length: int, lang: str = "aa") -> str:
    """Generate ``length`` random words, split into lines that each end with a period."""
    rng = random.Random(f"{seed} {lang}")
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(length)
    ]
    return "\n".join(
        " ".join(words[start : start + 15]) + "." for start in range(0, length, 15)
    )


def replace_words(text: str, seed: int, num_replacements: int) -> str:
    """Replace randomly chosen words in ``text`` with new, unique words."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"x{seed}y{index}"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


EDGE_CASE_ROWS = [
    (1, None, "aa", "web"),
    (2, "", None, "web"),
    (3, " \t\r\n ", "aa", None),
    (4, prose(4, 60), "aa", "web"),
    (4, prose(4, 60), "aa", "web"),
    (4, prose(5, 60, "bb"), "bb", "books"),
    (None, prose(6, 60), "aa", None),
    (None, None, None, None),
    (7, prose(7, 60_000), "aa", "books"),
    (8, "😀 é\u00a0e\u0301 \x00 12 ½ İ", "aa", "web"),
    (-9, "12 345 !?", "bb", ""),
]


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text, lang, source)`` rows; the last two are optional."""
    records = [dict(zip(_SCHEMA.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, _SCHEMA)).coalesce(2)


def with_extra_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add the named literal columns, a column with a dot in its name, and a map column."""
    extra_columns = dict.fromkeys([*column_names, "a.b"], lit("mine"))
    return df.withColumns(extra_columns | {"tags": create_map(lit("k"), lit(1))})


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
