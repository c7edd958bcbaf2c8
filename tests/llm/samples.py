"""Documents for the tests: small ones made up here, and those of the data folders."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import pyarrow.parquet as pq

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
WORD = re.compile("[^\x20\x09-\x0d]+")


def made_up_documents() -> list[tuple]:
    """Invented rows: null, empty and blank texts, copies, a long text and characters of all lengths."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdeéß漢😀") for _ in range(rng.randint(1, 7)))
    sentence = lambda n: " ".join(word() for _ in range(n))
    passage, long = sentence(40), sentence(4000)
    texts = [None, "", "  \n\t ", "one", "One", passage, passage, f"{sentence(9)} {passage} {sentence(7)}", f"{passage}\n{passage}", long, long + " end", "a" * 700, " x y\x0bz"]
    texts += [sentence(rng.randint(1, 60)) for _ in range(30)]
    return [(i * 3 - 6, text, rng.choice(["en", None]), rng.choice(["web", "web", "books", None]), len(text or "")) for i, text in enumerate(texts)]


def write_table(spark, folder: str, name: str, rows: list[tuple], schema: str) -> str:
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def read_rows(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def data_folder(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def words(text: str | None) -> list[str]:
    return WORD.findall(text or "")


def by_id(df) -> dict:
    rows = [r.asDict() for r in df.collect()]
    assert max(Counter(r["doc_id"] for r in rows).values(), default=1) == 1
    return {r["doc_id"]: r for r in rows}
