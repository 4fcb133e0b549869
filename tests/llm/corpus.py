"""Small synthetic test corpora. All texts are generated from random syllables."""

import random

from pyspark.sql import functions as F

from tests.support import create_df

# Column names that the operators use internally.
CLASHING_COLUMNS = "key row spans count rank label score position walk piece _range _tick _shift".split()


def generate_random_words(seed, num_words, syllables="ka lo mi nu pe ra si to vu ze"):
    """Return a list of random words that is deterministic for a given seed."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(syllables.split(), k=rng.randint(2, 4)))
        for _ in range(num_words)
    ]


def text(*word_lists):
    return " ".join(word for words in word_lists for word in words)


def with_clashing_columns(df):
    return df.withColumns({name: F.lit(name) for name in CLASHING_COLUMNS})


def create_documents_df(spark, rows, schema="doc_id BIGINT, text STRING"):
    """Create a DataFrame from ``rows``, with extra columns to expose column name collisions."""
    return with_clashing_columns(create_df(spark, schema, rows))


def collect_sorted_tuples(df, *columns):
    """Collect rows as tuples in a deterministic, null-safe order."""
    return sort_rows(map(tuple, df.select(*columns or df.columns).collect()))


def sort_rows(rows):
    return sorted(rows, key=repr)


def get_shuffle_column_types(df):
    """Return the column types of each shuffle in the DataFrame's physical plan."""
    stack = [df._jdf.queryExecution().executedPlan().initialPlan()]
    shuffles = []
    while stack:
        node = stack.pop()
        if node.nodeName() == "Exchange":
            shuffles.append(
                [field.dataType().typeName() for field in node.schema().fields()]
            )
        stack += [
            node.children().apply(index) for index in range(node.children().size())
        ]
    return shuffles
