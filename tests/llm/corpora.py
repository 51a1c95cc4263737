"""Small test corpora. All texts are synthetic."""

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwatch.sources.tables import create_summary_df

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "id variant row spans matches score fingerprint root salt size host site anchor owner origin scan".split()

SYLLABLES = "ka lo mi ne su ta ri vo be da fu ge ho ji".split()


def prose(seed: int, n_words: int, syllables: Sequence[str] = SYLLABLES) -> str:
    """Generate a text of random words, deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def table(
    spark: SparkSession, rows: Sequence[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame with at most three partitions and extra columns that expose name collisions."""
    df = create_summary_df(spark, rows, StructType.fromDDL(schema)).coalesce(3)
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("extra")))


def make_edge_case_documents(
    first_id: int, long_text_words: int = 30_000
) -> list[tuple[int | None, str | None]]:
    """Build rows with null, empty, blank, non-ASCII and very long texts, null IDs, a duplicate row and a reused ID."""
    texts = [
        None,
        "",
        " \t\n",
        "x",
        "Größe 日本語のテキスト 😀\0" * 9,
        prose(1, long_text_words),
        "z" * (long_text_words // 10),
    ]
    rows = list(enumerate(texts, first_id))
    duplicate_row = (first_id + 50, prose(2, 60))
    reused_id = first_id + 51
    return [
        *rows,
        duplicate_row,
        duplicate_row,
        (reused_id, prose(3, 40)),
        (reused_id, prose(4, 40)),
        (None, prose(5, 50)),
        (None, None),
    ]


def collect_sorted_tuples(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples in a deterministic order."""
    return in_order(map(tuple, df.collect()))


def in_order(rows) -> list[tuple]:
    """Sort rows in the order used by `collect_sorted_tuples`."""
    return sorted(rows, key=repr)


def uses_python(df: DataFrame) -> bool:
    """Return whether any operator in the physical plan runs outside the JVM."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(marker in plan for marker in ("Python", "Pandas", "Arrow"))
