"""Small synthetic corpora and edge-case rows that every operator must handle."""

import random
from collections import defaultdict

from pyspark.sql.functions import lit

# Column names the operators use themselves, added to test inputs to expose name collisions.
CONFLICTING_COLUMNS = "key row spans score kept words id length part start shard label component_id".split()

EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n "),
    (9004, "Alone"),
    (9005, "the very same row"),
    (9005, "the very same row"),
    (9006, "one id with a first text"),
    (9006, "and also quite another"),
    (None, "a row without an id"),
    (None, None),
    (9007, "Ünïcödé ÀÉ İ K 😀 漢字 no break \x00 nul"),
    (9008, "x" * 200_000),
    (9009, " ".join(f"long{n % 5003}" for n in range(60_000))),
]


def generate_text(seed, length, vocab_size=3000):
    rng = random.Random(seed)
    return " ".join(f"w{int(vocab_size ** rng.random())}" for _ in range(length))


def mutate_text(text, num_edits, seed):
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{seed}x{i}"
    return " ".join(words)


def make_documents_df(spark, rows):
    df = spark.createDataFrame(rows, "doc_id long, text string").coalesce(3)
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")))


def sorted_rows(rows):
    return sorted(map(tuple, rows), key=repr)


def reference_connected_components(edges):
    neighbours, roots = defaultdict(set), {}
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    for root in sorted(neighbours):
        queue = [root]
        for node in queue:
            if node not in roots:
                roots[node] = root
                queue.extend(neighbours[node] - roots.keys())
    return roots


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
