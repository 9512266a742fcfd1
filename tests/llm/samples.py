"""Builders for small test corpora. All texts are synthetic."""

import random

import pyarrow as pa

DOCUMENT_TYPES = {
    "doc_id": pa.int64(),
    "text": pa.string(),
    "lang": pa.string(),
    "source": pa.string(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "One",
    "ONE\t",
    "Déjà   vu 😀 中文 \u0301x İ ẞ \x00 end",
    "a b a b a b a b\r\na b a b a b a b\r\n\n \n \n",
    "It's  <|endoftext|> 12 345 ~ ~  'll\n\n\nx    y ",
    "\ufeff<b>#1 & $2 | 3%</b> *",
]


def generate_text(seed, n_words):
    """Generate random words, twenty per line. Texts from different seeds are very unlikely to overlap."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices("ghijklmnopqrstuvé", k=rng.randint(3, 8)))
        for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[start : start + 20]) for start in range(0, n_words, 20)
    )


def replace_random_words(text, seed, n_edits):
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"w{rng.randrange(10**9)}"
    return " ".join(words)


def table(rows, **column_types):
    """Build an Arrow table from tuples, filling missing trailing values with null."""
    return pa.Table.from_pylist(
        [dict(zip(column_types, row)) for row in rows], pa.schema(column_types)
    )


def documents(spark, rows):
    """Build a multi-partition DataFrame from (doc_id, text) tuples with optional lang and source."""
    return spark.createDataFrame(table(rows, **DOCUMENT_TYPES)).repartition(3)


def pages(spark, rows):
    """Build a multi-partition DataFrame from (page_id, url, html) tuples."""
    return spark.createDataFrame(
        table(rows, page_id=pa.int64(), url=pa.string(), html=pa.string())
    ).repartition(3)


def benchmark(spark, rows):
    """Build a DataFrame from (item_id, text) tuples."""
    return spark.createDataFrame(table(rows, item_id=pa.int64(), text=pa.string()))


def with_conflicting_columns(df):
    """Add columns whose names collide with the operators' working columns."""
    names = "row fields found kept digest length offset ids rank key host rule spans metrics _key Start Layout a.b"
    return df.selectExpr(
        "*",
        *[f"'clash' AS `{name}`" for name in names.split() if name not in df.columns],
    )


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
