"""Small document tables made up for the tests, with odd rows."""

import random

from pyspark.sql import types as T

SCHEMA = T.StructType([
    T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()),
    T.StructField("lang", T.StringType()), T.StructField("source", T.StringType()),
    # Names that the operators use inside their own plans.
    T.StructField("n_words", T.StringType()), T.StructField("key", T.LongType()), T.StructField("id", T.LongType())])


def prose(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice("aeioulnrst") for _ in range(rng.randint(2, 8))) for _ in range(n))


def frame(spark, texts: dict):
    rows = [(i, t, "en" if i % 2 else None, f"host{i % 3}" if i % 5 else None, None, 1, 2) for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def odd_texts() -> dict[int, str | None]:
    """Ordinary texts, copies and edits of them, and odd ones."""
    rng = random.Random(5)
    texts: dict[int, str | None] = {i: "\n".join(prose(rng, rng.randint(8, 60)) for _ in range(3)) for i in range(12)}
    for i in range(12, 20):
        words = texts[i % 4].split(" ")
        words[rng.randrange(len(words))] = "changed"
        texts[i] = " ".join(words)
    texts |= {20: None, 21: "", 22: " \t\n ", 23: "one two", 24: "One  two\n", 25: texts[3], 26: texts[3].upper(),
              27: "x" * 5000, 28: "a b " * 2000, 29: "é ß 漢字   end.\r\n\r\nlast,", 30: "\n\n\n",
              31: "a shared line of text\nunique tail", 32: "  A Shared Line Of Text \nother tail",
              33: prose(rng, 9000)}
    return texts
