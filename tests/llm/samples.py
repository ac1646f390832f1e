"""Sample inputs for the operator tests. All texts, vectors and chat turns are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two  WORDS",
    "It's 12345 o'clock, they'll say;\n\n  so\tbe it.  ",
    "Ünïcödé İstanbul  x  y　\n z \u0085 é è 日本語のテキスト です 🙂🙂 \x1c\x00 end",
    "a <|endoftext|> b  <|endoftext|><|endoftext|>\nc",
    "x" * 5000,
]


def generate_text(rng: random.Random, num_words: int, vocabulary: int = 5000) -> str:
    """Generate random text with a skewed word frequency distribution."""
    return " ".join(f"w{int(vocabulary ** rng.random())}" for _ in range(num_words))


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def make_edge_case_rows(seed: int = 0) -> list[tuple[int | None, str | None]]:
    """Build rows with edge-case and very long texts, extreme IDs, a duplicate row, a conflicting ID and a null ID."""
    rng = random.Random(seed)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (2**63 - 1, generate_text(rng, 70_000)),
        (-5, generate_text(rng, 40)),
    ]
    return [
        *rows,
        rows[-1],
        (-5, generate_text(rng, 30)),
        (None, generate_text(rng, 20)),
    ]


def documents(
    spark: SparkSession, rows: list[tuple], extra_cols: tuple[str, ...] = ()
) -> DataFrame:
    """Create a ``(doc_id, text)`` DataFrame, with ``extra_cols`` set to ``"extra"`` to test name collisions."""
    schema = ", ".join(
        ["doc_id long", "text string", *(f"`{name}` string" for name in extra_cols)]
    )
    return spark.createDataFrame(
        [(*row, *["extra"] * len(extra_cols)) for row in rows], schema
    ).coalesce(3)


def reference_connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component, using simple union-find."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for src, dst in edges:
        low, high = sorted((find_root(src), find_root(dst)))
        parent[high] = low
    return {node: find_root(node) for node in nodes}


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_udf(df: DataFrame) -> bool:
    return any(
        keyword in get_physical_plan(df) for keyword in ("Python", "Pandas", "Arrow")
    )
