"""Small synthetic corpora for the tests."""

from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = "doc_id long, text string"
SOURCED_DOCUMENTS_SCHEMA = "doc_id long, text string, source string"
ITEMS_SCHEMA = "item_id long, text string"
PAGES_SCHEMA = "page_id long, url string, html string"

# Column names that the operators use internally, to test for name collisions.
CLASHING_NAMES = """
    _copies _digest _key_doc_id _rewritten _spans bucket content copies digest hash label n_words
    node part payload root row score shard size start text_hash verdict words""".split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate random words, twelve per line, interspersed with stop words."""
    rng = Random(seed)
    words = [
        (
            rng.choice(["the", "of", "and"])
            if position % 4 == 1
            else "".join(rng.choices("abcdefghijklmnopé", k=rng.randint(4, 7)))
        )
        for position in range(n_words)
    ]
    return "\n".join(
        " ".join(words[start : start + 12]) for start in range(0, n_words, 12)
    )


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Return ``text`` with ``n_edits`` randomly chosen words replaced."""
    words = text.split()
    for position in Random(seed).sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}at{position}"
    return " ".join(words)


# Null and empty values, unusual whitespace, a very long text, duplicate rows and a duplicate ID.
EDGE_CASE_DOCUMENTS = [
    (901, None),
    (902, ""),
    (903, " \t\n\x0b\x0c\r "),
    (904, "one"),
    (905, "Ünï cödé \U0001f600 \x00 İß\r\nline\r\nline\r\n"),
    (906, generate_text(906, 30_000)),
    (907, generate_text(907, 40)),
    (907, generate_text(907, 40)),
    (907, generate_text(908, 50)),
    (None, generate_text(909, 30)),
    (None, None),
    (-(2**63), generate_text(910, 25)),
]


def documents(
    spark: SparkSession, rows: list[tuple], schema: str = DOCUMENTS_SCHEMA
) -> DataFrame:
    """Build a three-partition DataFrame of ``rows`` with extra columns named like internal ones."""
    df = spark.createDataFrame(rows, schema).coalesce(3)
    return df.withColumns({name: lit(name) for name in [*CLASHING_NAMES, "with.dot"]})


def to_sorted_tuples(rows) -> list[tuple]:
    """Convert rows to tuples, sorted deterministically by their ``repr``."""
    return sorted(map(tuple, rows), key=repr)
