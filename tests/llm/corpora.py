"""Small test corpora. All texts are synthetic."""

import random

DOCS_SCHEMA = "doc_id bigint, text string"

_SYLLABLES = "ka lo mi ne ru sa ti vo ze bu da fe gi ho ju é ß".split()

# Column names that the operators use for their own output or intermediate columns.
CONFLICTING_COLUMNS = [
    "key",
    "result",
    "found",
    "salt",
    "node",
    "count",
    "score",
    "spans",
    "kept",
    "a.b",
]


def random_words(rng, n_words):
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def random_text(rng, n_words):
    return " ".join(random_words(rng, n_words))


def make_edge_case_rows():
    """Return rows covering nulls, empty and very long texts, duplicate rows and duplicate ids."""
    rng = random.Random(0)
    duplicate_text = "\n".join(random_text(rng, 12) for _ in range(3))
    return [
        (1, None),
        (2, ""),
        (3, " \n\t "),
        (4, duplicate_text),
        (4, duplicate_text),
        (5, random_text(rng, 30)),
        (5, random_text(rng, 30)),
        (None, random_text(rng, 30)),
        (None, duplicate_text),
        (None, None),
        (-(1 << 62), "one"),
        (1 << 62, "\n".join(random_text(rng, 40) for _ in range(1_500))),
        (6, "x" * 200_000),
        (7, "ÄÖÜ \U0001f600 ▁ \x00   日本語 \r\n end "),
    ]


def make_edge_case_docs(spark):
    """Return the edge-case rows as a DataFrame, with extra columns that have conflicting names."""
    extra_schema = ", ".join(f"`{name}` string" for name in CONFLICTING_COLUMNS)
    rows = [
        (*row, *["mine"] * len(CONFLICTING_COLUMNS)) for row in make_edge_case_rows()
    ]
    return spark.createDataFrame(rows, f"{DOCS_SCHEMA}, {extra_schema}")


def sort_null_safe(rows):
    """Return the rows as sorted tuples, with nulls last."""
    return sorted(
        (tuple(row) for row in rows), key=lambda row: [(x is None, x) for x in row]
    )
