import random
from collections import Counter

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from adloom.llm.bpe import (
    Vocabulary,
    decode_tokens,
    encode_and_decode,
    encode_texts,
    read_vocabulary,
)
from adloom.llm.kernels.pieces import SPLIT_PATTERN, character_classes, pretokenize
from adloom.llm.kernels.transducer import Transducer
from adloom.llm.kernels.utf8 import decode_utf8_stream
from adloom.llm.reports import default_rank_file
from tests.llm.corpus import (
    assert_columns_preserved,
    count_row_occurrences,
    documents,
    make_edge_case_documents,
)

CHARACTER_CLASSES = character_classes()
EDGE_CASE_TEXT = st.text(alphabet="'strevmldSa1²  \n\t\x1c\x85 \0!é漢😀", max_size=14)
UTF8_BOUNDARY_BYTES = st.sampled_from(
    b"a\x80\x90\x9f\xa0\xbf\xc0\xc3\xe0\xe6\xed\xf0\xf1\xf4\xff"
)


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary(default_rank_file())


def build_tiktoken_encoding(vocabulary, pattern=SPLIT_PATTERN):
    return tiktoken.Encoding(
        "check", pat_str=pattern, mergeable_ranks=vocabulary.ranks, special_tokens={}
    )


@settings(max_examples=600, deadline=None, database=None)
@given(st.lists(EDGE_CASE_TEXT | st.text() | st.none(), max_size=6))
def test_pretokenize_matches_split_pattern(texts):
    expected = [
        [piece.encode() for piece in regex.findall(SPLIT_PATTERN, text or "")]
        for text in texts
    ]
    assert (
        pretokenize(pa.array(texts, pa.string()), CHARACTER_CLASSES).to_pylist()
        == expected
    )


@pytest.mark.parametrize(
    "file, max_arcs",
    [("byte_bpe_50k", 10**6), ("byte_bpe_50k", 50), ("byte_bpe_multi_50k", 10**6)],
)
def test_transducer_matches_tiktoken(file, max_arcs):
    vocabulary = read_vocabulary(default_rank_file().replace("byte_bpe_50k", file))
    rng = random.Random(5)
    alphabets = ["a", "ab", "=-", "0", "01", " .", "etaoinshr", "éñü漢字😀ß", "ÃÂ"]
    pieces = [
        "".join(rng.choices(rng.choice(alphabets), k=rng.randint(0, 70)))
        for _ in range(1500)
    ]
    transducer = Transducer(vocabulary.ranks, vocabulary.merges, max_arcs)
    encoded = transducer.encode(pa.array([piece.encode() for piece in pieces]))
    assert encoded.to_pylist() == build_tiktoken_encoding(
        vocabulary, "(?s).+"
    ).encode_ordinary_batch(pieces)


def test_lookahead_is_bounded_for_long_words(vocabulary):
    transducer = Transducer(vocabulary.ranks, vocabulary.merges)
    transducer.encode(pa.array([b"ab" * 50_000, b"=" * 100_000]))
    assert len(transducer._states) < 500


@settings(max_examples=600, deadline=None, database=None)
@given(st.lists(st.lists(UTF8_BOUNDARY_BYTES, max_size=4).map(bytes)))
def test_streaming_decode_matches_one_shot_decode(chunks):
    assert "".join(decode_utf8_stream(chunks)) == b"".join(chunks).decode(
        errors="replace"
    )


def test_streaming_decode_emits_character_on_final_byte():
    assert list(decode_utf8_stream(bytes([byte]) for byte in "a😀é".encode())) == [
        "a",
        "",
        "",
        "",
        "😀",
        "",
        "é",
    ]


def test_edge_case_documents_match_tiktoken_and_round_trip(spark, vocabulary):
    rows = [*make_edge_case_documents(), (1, "<|endoftext|> isn't special\n\n  here  ")]
    result_df = decode_tokens(
        encode_texts(documents(spark, rows), vocabulary), vocabulary, chunk=3
    )
    encode = build_tiktoken_encoding(vocabulary).encode_ordinary
    expected = Counter(
        (doc_id, tuple(encode(text or "")), text or "") for doc_id, text in rows
    )
    assert (
        count_row_occurrences(result_df, "doc_id", "token_ids", "decoded") == expected
    )
    assert (
        count_row_occurrences(
            encode_and_decode(documents(spark, rows), vocabulary),
            "doc_id",
            "token_ids",
            "decoded",
        )
        == expected
    )
    assert_columns_preserved(result_df, "token_ids", "decoded")


def test_invalid_token_ids_decode_to_replacement_characters(spark, vocabulary):
    ascii_id = vocabulary.ranks[b"a"]
    lead_byte_id = vocabulary.ranks[b"\xc3"]
    tokens_df = spark.createDataFrame(
        [
            (None,),
            ([ascii_id, -1, None, 10**6],),
            ([lead_byte_id, ascii_id, lead_byte_id],),
        ],
        "token_ids array<int>",
    )
    assert count_row_occurrences(
        decode_tokens(tokens_df, vocabulary), "decoded"
    ) == Counter([("",), ("a���",), ("�a�",)])


def test_handles_empty_input(spark, vocabulary):
    assert (
        decode_tokens(
            encode_texts(documents(spark, []), vocabulary), vocabulary
        ).collect()
        == []
    )


def test_vocabulary_rejects_tokens_without_valid_merge():
    with pytest.raises(ValueError, match="not a merge"):
        Vocabulary.from_ranks(
            {bytes([code]): code for code in range(256)} | {b"abc": 256}
        )
