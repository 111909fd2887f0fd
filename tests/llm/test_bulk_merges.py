import json
import random

import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from finloom.llm import queries
from finloom.llm.bulk_merges import BulkEncoder
from finloom.llm.tokenizing import LATIN_LETTERS, library_encoder, tokenizer_file
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    texts_to_ragged,
    reference_token_ids,
    generate_text,
)


def random_words(letters: str, max_length: int) -> str:
    """Generate a reproducible string of space-separated random words."""
    rng = random.Random(0)
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(1, max_length)))
        for _ in range(2_000)
    )


TEXTS = [
    *EDGE_CASE_TEXTS,
    generate_text(0, 500),
    *(random_words(letters, 40) for letters in ["a", "ab", "etaoinsh", LATIN_LETTERS]),
]


@pytest.mark.parametrize("name", [queries.WORD_TOKENIZER, queries.BYTE_TOKENIZER])
def test_ids_match_reference_tokenizer(name):
    encode = library_encoder(
        Tokenizer.from_file(tokenizer_file(name)).to_str(), BulkEncoder
    )
    assert encode.piecewise
    for texts in (TEXTS, TEXTS[::-1], [""]):
        assert [
            ids.tolist() for ids in encode(texts_to_ragged(texts))
        ] == reference_token_ids(name, texts)


def test_uncached_short_words_do_not_call_tokenizer():
    tokenizer = Tokenizer.from_file(tokenizer_file(queries.WORD_TOKENIZER))
    calls = []

    def encode_text_spy(text):
        calls.append(text)
        return tokenizer.encode(text, add_special_tokens=False).ids

    def encode_word_spy(word):
        calls.append(word)
        return [token.id for token in tokenizer.model.tokenize(word)]

    encode = BulkEncoder(tokenizer, encode_text_spy, encode_word_spy)
    text = random_words(LATIN_LETTERS, 15)
    calls.clear()
    assert [encode(texts_to_ragged([text])).values.tolist()] == reference_token_ids(
        queries.WORD_TOKENIZER, [text]
    )
    assert not calls


@pytest.mark.parametrize(
    "change",
    [
        {},
        {"merges": []},
        {"ignore_merges": True},
        {"end_of_word_suffix": "</w>"},
        {"merges": [], "continuing_subword_prefix": "##"},
        {"type": "WordLevel", "unk_token": "z"},
    ],
    ids=str,
)
def test_model_variants_match_reference_tokenizer(change):
    tokens = [*LATIN_LETTERS, "ab", "ba", "aba", "bb", "aaa"]
    # Two merge rules produce "aba", and the first rule depends on the output of a later one.
    merges = [("ab", "a"), ("b", "b"), ("a", "b"), ("b", "a"), ("a", "ba")]
    tokenizer = Tokenizer(
        models.BPE({token: token_id for token_id, token in enumerate(tokens)}, merges)
    )
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    definition = json.loads(tokenizer.to_str())
    definition = json.dumps(definition | {"model": definition["model"] | change})
    text = random_words("ab", 9)
    ids = library_encoder(definition, BulkEncoder)(texts_to_ragged([text]))
    assert ids.values.tolist() == Tokenizer.from_str(definition).encode(text).ids
