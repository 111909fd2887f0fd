import cProfile
import hashlib
import json
import random
from functools import cache
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from finloom.llm import queries, tokenizing
from finloom.llm.bpe import (
    BYTE_OF_CHARACTER,
    BytePairCodec,
    PrefixEncoder,
    decode_ids,
    encode_texts,
    read_tokenizer_json,
)
from finloom.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from finloom.llm.tokenizing import library_encoder, tokenizer_file
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    texts_to_ragged,
    make_documents_df,
    reference_token_ids,
    make_edge_case_rows,
    packed,
)
from tests.support import assert_rows_equal, make_df, rows

FRAGMENTS = [
    *"aAeéÉßs t\n\r\t.,!-'1ÿ̸́\x85  　\x1c",
    "'s",
    "ing",
    "  ",
    "<|endoftext|>",
    "aaaa",
]


@cache
def coders(name):
    definition = read_tokenizer_json(tokenizer_file(name))
    return (
        Tokenizer.from_str(definition),
        BytePairCodec(definition),
        library_encoder(definition),
    )


@pytest.mark.parametrize("name", [WORD_TOKENIZER, BYTE_TOKENIZER])
@settings(deadline=None, max_examples=300)
@given(
    texts=st.lists(
        st.text() | st.lists(st.sampled_from(FRAGMENTS), min_size=8).map("".join),
        max_size=5,
    )
)
def test_encode_and_decode_match_reference_tokenizer(name, texts):
    reference, codec, cached_encoder = coders(name)
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    ids = codec.encode(texts_to_ragged(texts))
    assert codec.encode.piecewise and cached_encoder.piecewise
    assert (
        [row.tolist() for row in ids]
        == [row.tolist() for row in cached_encoder(texts_to_ragged(texts))]
        == expected
    )
    assert codec.decode(ids).to_pylist() == [
        reference.decode(row, skip_special_tokens=False) for row in expected
    ]


@pytest.mark.parametrize("seed", range(30))
def test_prefix_encoder_matches_naive_bpe_with_random_merges(seed):
    rng = random.Random(seed)
    tokens = ["a", "b"]
    merges = []
    while len(merges) < 25:
        pair = rng.choices(tokens[: 3 + len(tokens) // 2], k=2)
        if "".join(pair) not in tokens:
            merges.append(pair)
            tokens.append("".join(pair))
    vocabulary = {
        token: token_id
        for token_id, token in enumerate([*BYTE_OF_CHARACTER, *reversed(tokens[2:])])
    }
    encoder = PrefixEncoder({"vocab": vocabulary, "merges": merges})
    for _ in range(40):
        parts = rng.choices("aab", k=rng.randint(1, 40))
        word = "".join(parts)
        while candidates := [
            (merges.index(parts[i : i + 2]), i)
            for i in range(len(parts))
            if parts[i : i + 2] in merges
        ]:
            rank, i = min(candidates)
            parts[i : i + 2] = ["".join(merges[rank])]
        assert encoder.encode(word) == [vocabulary[part] for part in parts]


def test_full_cache_and_unsplittable_tokenizer_preserve_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "CACHED_PIECES", 5)
    base_config = json.loads(read_tokenizer_json(tokenizer_file(BYTE_TOKENIZER)))
    prefix_space_config = base_config | {
        "pre_tokenizer": base_config["pre_tokenizer"] | {"add_prefix_space": True}
    }
    for definition in map(json.dumps, (base_config, prefix_space_config)):
        reference, encoder = Tokenizer.from_str(definition), library_encoder(definition)
        for _ in range(2):
            assert [
                row.tolist() for row in encoder(texts_to_ragged(EDGE_CASE_TEXTS))
            ] == [reference.encode(t or "").ids for t in EDGE_CASE_TEXTS]


@pytest.mark.parametrize("name", [WORD_TOKENIZER, BYTE_TOKENIZER])
def test_accented_letters_next_to_punctuation_and_newlines_match_reference(name):
    _, codec, cached_encoder = coders(name)
    texts = [
        f"a{x}{punct}\n{x}{punct}s {x}\u0301{punct}"
        for x in map(chr, range(0x80, 0x180))
        for punct in "!',-./"
    ]
    for encode in (codec.encode, cached_encoder):
        assert [
            row.tolist() for row in encode(texts_to_ragged(texts))
        ] == reference_token_ids(name, texts)


def test_cache_hits_avoid_per_piece_python_calls():
    rng = random.Random(0)
    encoder = library_encoder(read_tokenizer_json(tokenizer_file(WORD_TOKENIZER)))
    texts = [" ".join("".join(rng.choices("abcdefgh", k=8)) for _ in range(20_000))]
    encoder(texts_to_ragged(texts))
    with cProfile.Profile() as profile:
        cached_ids = encoder(texts_to_ragged(texts))
    assert sum(entry.callcount for entry in profile.getstats()) < 1_000
    assert [row.tolist() for row in cached_ids] == reference_token_ids(
        WORD_TOKENIZER, texts
    )


def test_rejects_tokenizer_with_dropout(tmp_path):
    definition = json.loads(Path(tokenizer_file(WORD_TOKENIZER)).read_text())
    definition["model"]["dropout"] = 0.1
    (tmp_path / "random.json").write_text(json.dumps(definition))
    with pytest.raises(ValueError, match="dropout"):
        read_tokenizer_json(str(tmp_path / "random.json"))


def test_byte_level_encoding_round_trips(spark):
    path = tokenizer_file(BYTE_TOKENIZER)
    records = make_edge_case_rows()
    assert_rows_equal(
        decode_ids(encode_texts(make_documents_df(spark, records), path), path),
        [(doc_id, t or "") for doc_id, t in records],
    )
    invalid_ids_df = make_df(
        spark, "doc_id bigint, ids binary", [(1, None), (2, packed([64, 2**31, 127]))]
    )
    assert rows(decode_ids(invalid_ids_df, path)) == [(1, ""), (2, "a�")]
    assert rows(encode_texts(make_documents_df(spark, []), path)) == []


def test_round_trip_query_hashes_match_reference(spark, tmp_path):
    records = make_edge_case_rows()
    reference = coders(WORD_TOKENIZER)[0]
    make_documents_df(spark, records).write.parquet(str(tmp_path / "documents.parquet"))
    expected = [
        (
            doc_id,
            len(ids),
            *(
                hashlib.sha256(x).hexdigest()
                for x in (packed(ids), reference.decode(ids, False).encode())
            ),
        )
        for (doc_id, _), ids in zip(
            records, reference_token_ids(WORD_TOKENIZER, [text for _, text in records])
        )
    ]
    assert_rows_equal(queries.byte_pair_round_trip(spark, str(tmp_path)), expected)
