"""Corpus tables for the tests. All texts here are synthetic."""

import os
import random
from functools import cache
from pathlib import Path

import pyarrow.parquet as pq
import tokenizers

from rosterflow.llm.tasks import tokenizer_path
from tests.support.data import make_arrow_table, make_df

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "score",
    "row",
    "copy",
    "group",
    "shard",
    "fingerprint",
    "label",
    "weight",
    "position",
    "start",
    "a.b",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n \t",
    "one",
    "Two  words ",
    "it's we'RE don't 'll",
    "a <|endoftext|> b<|endoftext|>  <|startoftext|>c",
    "no\u00a0 break\u2003 \u3000 wide\u0085 \x1c \x0b\x0c end\r\n",
    "e\u0301 \u0301e ΟΔΟΣ. İstanbul ß ﬁn",
    "日本語の文章には空白がありません。",
    "emoji 🙂 🇩🇪 𝒳, 𝟙𝟚 and new letters a\u088fb \U000323b0c",
    "3.14, 1,000. x.y,z... ,.",
    "nul\x00byte \ufffd",
    "x" * 3000,
    " " * 500 + "far" + "\n" * 300,
    "same text in two rows",
    "same text in two rows",
]


def generate_text(
    rng: random.Random,
    num_words: int,
    syllables: str = "ka lo mi ten ur sa vo ni re du",
) -> str:
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def make_edge_case_documents() -> list[dict]:
    """The awkward texts, a very long one, a repeated row and a row without an id."""
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(random.Random(0), 40_000).replace("du ", "du.\n"),
    ]
    docs = [{"doc_id": 7 * i - 20, "text": text} for i, text in enumerate(texts)]
    return [*docs, docs[5], {"doc_id": None, "text": "a row without an id"}]


def documents(spark, docs: list[dict], num_partitions: int = 3):
    """Build a DataFrame of documents that also has the :data:`CONFLICTING_COLUMNS`."""
    extra_columns = (f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS)
    return (
        make_df(spark, docs, SCHEMAS["documents"])
        .repartition(num_partitions)
        .selectExpr("*", *extra_columns)
    )


def write_corpus(output_dir: Path, **tables: list[dict]) -> str:
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def get_test_data_dir(size: str = "sf0.01") -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / size)


@cache
def given(table: str, size: str = "sf0.01") -> list[dict]:
    return pq.read_table(f"{get_test_data_dir(size)}/{table}.parquet").to_pylist()


@cache
def library_tokenizer(name: str) -> tokenizers.Tokenizer:
    return tokenizers.Tokenizer.from_file(tokenizer_path(name))


def get_reference_token_ids(name: str, text: str | None) -> list[int]:
    return library_tokenizer(name).encode(text or "", add_special_tokens=False).ids


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
