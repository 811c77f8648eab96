"""Helpers for building and inspecting small test corpora. All texts are synthetic."""

from collections.abc import Iterable, Mapping
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cartlake.frames import create_report_df

SYLLABLES = ["ka", "lo", "mi", "tre", "sün", "vé", "or", "ant", "ish", "qu", "ße", "do"]

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    " \t\r\n\x0b\x0c",
    "one",
    "Two Words",
    "a\x00b \x1c c\u00a0d\u3000e\u0085f",
    "ÀÉ İstanbul ΟΔΟΣ \N{KELVIN SIGN} 漢字かな \N{GRINNING FACE}",
    "it's <|endoftext|> we'll  \n  see<|startoftext|>'re e\u0301 12,345",
]


def generate_text(rng: Random, n_words: int, words_per_line: int = 12) -> str:
    def generate_word(position: int) -> str:
        word = "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4)))
        return word + (
            ".\n" if position % words_per_line == words_per_line - 1 else " "
        )

    return "".join(map(generate_word, range(n_words))).strip()


def corpus(
    spark: SparkSession, texts: Mapping[int, str | None] | Iterable[str | None]
) -> DataFrame:
    """Create a multi-partition documents DataFrame, using mapping keys or zero-based positions as ids."""
    rows = texts.items() if isinstance(texts, Mapping) else enumerate(texts)
    return create_report_df(spark, rows, "doc_id long, text string").repartition(
        3, "doc_id"
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal or output columns, and one that needs escaping."""
    column_names = """document counts row count key start size score kept lines dropped n_lines n_words fingerprint
        component_id shard epoch batch ids part list_id rank outcome original a.b`c"""
    return df.select("*", *(lit("extra").alias(name) for name in column_names.split()))


def make_docs_with_edge_case_ids(spark: SparkSession, text: str) -> DataFrame:
    """Create documents with a duplicate row, an id with two texts (``text`` sorts first), and a null id."""
    rows = [(1, text), (1, text), (2, text + "~"), (2, text), (None, text)]
    return with_clashing_columns(
        create_report_df(spark, rows, "doc_id long, text string")
    )


def collect_by_doc_id(df: DataFrame, *columns: str) -> dict:
    """Map each ``doc_id`` to its column value, or tuple of values, and assert that the ids are unique."""
    rows = df.select("doc_id", *columns).collect()
    values_by_id = {
        row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows
    }
    assert len(values_by_id) == len(rows)
    return values_by_id


def plan_uses_python(df: DataFrame, capsys) -> bool:
    df.explain()
    plan = capsys.readouterr().out
    return any(node in plan for node in ("Python", "Pandas", "Arrow", "ExistingRDD"))
