"""Documents made up for the tests, with odd rows among them."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

# "code", "kept" and "row" clash with names the operators use inside.
SCHEMA = "doc_id bigint, text string, source string, code string, kept string, row string"
LETTERS = "abcdefghijklmnopqrstuvwxyzäß"


def prose(seed: int, n: int) -> list[str]:
    """``n`` invented words."""
    pick = random.Random(seed)
    return ["".join(pick.choices(LETTERS, k=pick.randint(2, 7))) for _ in range(n)]


def texts() -> dict[int, str | None]:
    base = prose(1, 200)
    shared = " ".join(prose(2, 60))
    out: dict[int, str | None] = {0: None, 1: "", 2: " \t\n ", 3: "one", 4: "One  TWO", 5: " ".join(base), 6: " ".join(base)}
    out[7] = " ".join([*base[:100], "changed", *base[101:]])
    out[8] = "x " * 400 + shared
    out[9] = "x " * 70 + "y"
    out[10] = " ".join(prose(3, 20000)) + "\n" + shared
    for i in range(11, 41):
        out[i] = "Home | About\n" + " ".join(prose(100 + i, 40)) + f"\n  home | about \r\n\n{shared if i % 7 == 0 else 'end ▁'}"
    return out


def documents(spark: SparkSession, own: dict[int, str | None] | None = None) -> DataFrame:
    rows = [(i, t, None if i % 5 == 0 else "s", "c", "k", "r") for i, t in (texts() if own is None else own).items()]
    return spark.createDataFrame(rows, SCHEMA)


def saved(folder: str, **tables: DataFrame) -> str:
    """A data folder with the given tables."""
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return folder
