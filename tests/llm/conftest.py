import pytest
from pyspark.sql import DataFrame

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def documents(spark):
    """Build a documents table from (doc_id, text) or (doc_id, text, source) rows made up for a test."""

    def build(rows: list[tuple]) -> DataFrame:
        full = [(r[0], r[1], "en", r[2] if len(r) > 2 else "s", len(r[1] or "")) for r in rows]
        return spark.createDataFrame(full, DOCUMENT).repartition(3)

    return build


@pytest.fixture(scope="session")
def odd_rows():
    """Rows made up for the tests: NULLs, empty and long texts, repeated rows and repeated ids."""
    long_text = " ".join(f"word{i % 5000}" for i in range(60_000))
    return [
        (1, "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda"),
        (2, "alpha  beta gamma\tdelta epsilon zeta eta theta iota kappa lambda"),
        (3, None),
        (4, ""),
        (5, " \n\t"),
        (6, "Ünï çödé 😀 <|endoftext|> text", None),
        (7, long_text),
        (8, long_text),
        (None, "a text without an id that is long enough to stay in the set of texts"),
        (9, "the same row twice, with ten words or more in each of the two copies"),
        (9, "the same row twice, with ten words or more in each of the two copies"),
        (10, "one id"),
        (10, "but two texts"),
    ]
