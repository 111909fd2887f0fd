"""Small test corpora. All texts are synthetic."""

import random

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from finloom.llm.ragged import Ragged
from finloom.llm.tokenizing import tokenizer_file
from tests.support import make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two WORDS",
    "It's 12.5%, isn't it?!  Yes...\n\nNo\nway \n out",
    "ÉCOLE école é İstanbul ΟΔΟΣ straße 北岬 🙂🙂 a b c　 d\x85 e\x1f f",
    "nul\x00byte <|endoftext|>x<|startoftext|> <|ENDOFTEXT|>",
    "ab" * 3_000,
]
# Possible input column names that collide with the operators' internal or output columns.
CONFLICTING_COLUMNS = [
    "score",
    "ids",
    "key",
    "row",
    "size",
    "node",
    "label",
    "content",
    "sketch",
    "training",
    "host",
    "_kept_0",
]


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences of synthetic words with a skewed frequency distribution."""
    rng = random.Random(seed)
    syllables = [
        "ta",
        "re",
        "mi",
        "so",
        "lun",
        "ké",
        "dor",
        "vi",
        "an",
        "pe",
        "gu",
        "sha",
    ]
    words = [
        "".join(rng.choices(syllables, k=rng.choice([1, 1, 2, 3])))
        for _ in range(num_words)
    ]
    return " ".join(
        " ".join(words[i : i + 9]).capitalize() + "." for i in range(0, num_words, 9)
    )


def make_edge_case_rows(long_text_words: int = 30_000) -> list[tuple]:
    """Build rows with edge-case, typical and very long texts, duplicate texts, rows and IDs, and null IDs."""
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, long_text_words),
        *(generate_text(seed % 9 + 1, 60) for seed in range(12)),
    ]
    records = list(enumerate(texts))
    return [
        *records,
        records[12],
        (13, generate_text(50, 40)),
        (None, generate_text(1, 60)),
        (None, None),
        (-(2**62), "last"),
    ]


def make_documents_df(spark, records):
    """Build a multi-partition DataFrame of ``doc_id`` and ``text``, plus extra columns with conflicting names."""
    docs = make_df(spark, "doc_id bigint, text string", records).repartition(3)
    return docs.selectExpr("*", *(f"'extra' AS {name}" for name in CONFLICTING_COLUMNS))


def texts_to_ragged(texts) -> Ragged:
    return Ragged.from_binary(pa.array([text or "" for text in texts], pa.string()))


def reference_token_ids(name: str, texts) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def packed(ids) -> bytes:
    return np.array(ids, "<u4").tobytes()
