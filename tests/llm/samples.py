"""Small corpora and plain-Python reference implementations shared across test modules. All text is synthetic."""

import random
import re
from pathlib import Path

import duckdb

from flockplan.session import create_literal_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
SYLLABLES = {
    "north": ["sk", "ja", "vo", "rn", "el", "ti", "by", "ø"],
    "south": ["la", "mi", "que", "ro", "ti", "ña", "el", "zu"],
    "east": ["ка", "ло", "ми", "ст", "ви", "на", "ро", "ть"],
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two WORDS",
    "12 345 ... !!!",
    "no break space \x1c\x85 İKK ẞ",
    "a\x00b \x01 日本語のテキスト。 🙂🙂 é",
    "\n\nline\r\nline\r\n\nline\n",
]


def split_words(text, lower=False):
    text = text or ""
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda m: m[0].lower(), text) if lower else text,
    )


def generate_words(rng: random.Random, count: int, lang: str = "north") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 5))) for _ in range(count)
    ]


def generate_prose(rng: random.Random, n_lines: int, lang: str = "north") -> str:
    """Generate text with one twelve-word sentence per line."""
    return "\n".join(
        " ".join(generate_words(rng, 12, lang)).capitalize() + "."
        for _ in range(n_lines)
    )


def create_texts_df(spark, texts):
    """Create a ``doc_id, text`` DataFrame with sequential IDs starting at 0."""
    return create_literal_df(spark, enumerate(texts), "doc_id bigint, text string")


def collect_sorted(df):
    return sorted(df.collect(), key=lambda row: row.doc_id)


def run_sql(path: str, statement: str):
    """Register a Parquet file as a DuckDB view named after it, run a statement and return column names and rows."""
    with duckdb.connect() as connection:
        connection.execute(f"CREATE VIEW {Path(path).stem} AS FROM '{path}'")
        result = connection.execute(statement)
        return [column[0] for column in result.description], result.fetchall()


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
