"""Small made-up document tables for the tests, odd rows included."""

import random

SCHEMA = "doc_id bigint, text string, source string, size string, row string, label int"


def words(seed: int, count: int) -> list[str]:
    rnd = random.Random(seed)
    return ["".join(rnd.choice("abcdefghijklmnop") for _ in range(rnd.randint(2, 7))) for _ in range(count)]


def documents(spark, *texts):
    """Rows with the given texts, ids from 1, and further columns whose names operators use themselves."""
    rows = [(i, t, f"s{i % 3}" if i % 4 else None, "x", "y", 0) for i, t in enumerate(texts, 1)]
    return spark.createDataFrame(rows, SCHEMA)


def odd_documents(spark):
    """Null and empty texts, a null id, repeated rows and ids, white space only, one long text."""
    text = " ".join(words(1, 60))
    rows = [(1, text), (1, text), (2, text), (3, None), (4, ""), (None, text), (5, " \n\t"), (5, "é " * 3),
            (6, " ".join(words(2, 5000))), (None, None)]
    return spark.createDataFrame([(i, t, None, "x", "y", 0) for i, t in rows], SCHEMA)
