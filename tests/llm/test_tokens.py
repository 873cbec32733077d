import functools
import os

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models

from figuremill.llm import tokens
from figuremill.llm.texts import iter_byte_blocks
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_prose

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"]
TEXT_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x00\xa0 \u0301ΣİéaB7.,'▁",
    " ",
    " ",
    "'s",
    "<|endoftext|>",
    "<s>",
    "the",
    "数",
]
EDGE_CASE_TEXT_STRATEGY = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text(),
    min_size=1,
    max_size=8,
)


def get_tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@functools.cache
def encoders(name):
    """Return the encoder under test and a reference function that encodes full texts with the tokenizer library."""
    if name.endswith(".model"):
        return (
            tokens.Encoder(get_tokenizer_path(name)),
            SentencePieceProcessor(model_file=get_tokenizer_path(name)).encode,
        )
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    return (
        tokens.Encoder(get_tokenizer_path(name)),
        lambda text: tokenizer.encode(text, add_special_tokens=False).ids,
    )


def assert_same_ids(name, texts):
    encoder, reference_encode = encoders(name)
    ids, offsets = encoder.ids(pa.array(texts))
    assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == [
        reference_encode(text) for text in texts
    ]
    assert encoder.lengths(pa.array(texts)).tolist() == np.diff(offsets).tolist()


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(deadline=None, max_examples=200, derandomize=True)
@given(texts=EDGE_CASE_TEXT_STRATEGY)
def test_segmentation_preserves_token_ids(name, texts):
    assert_same_ids(name, texts)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_splits_long_text_into_short_segments(name):
    segments, _ = encoders(name)[0].cut(pa.array([generate_prose(1, 5000)]))
    assert max(map(len, segments.to_pylist())) < 100


def test_segment_cache_eviction_preserves_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "_MAX_REMEMBERED_BYTES", 2000)
    for seed in range(5):
        assert_same_ids(
            TOKENIZER_FILES[0],
            [generate_prose(seed, 400), *filter(None, EDGE_CASE_TEXTS)],
        )


def test_skips_segmentation_when_tokens_span_spaces(tmp_path):
    Tokenizer(models.WordLevel({"?": 0, "New York": 1}, unk_token="?")).save(
        str(tmp_path / "phrases.json")
    )
    ids, _ = tokens.Encoder(str(tmp_path / "phrases.json")).ids(
        pa.array(["New York", "York"])
    )
    assert ids.tolist() == [1, 0]


def test_blocks_are_balanced_by_bytes():
    texts = pa.array(["a" * size for size in (3, 3, 3, 50, 0, 8, 1)])
    assert [len(block) for block in iter_byte_blocks(texts, 10)] == [2, 1, 1, 2, 1]


def test_token_limit_is_inclusive(spark):
    counts_df = tokens.count_tokens(
        documents(spark, ["a b", "a b c"]),
        get_tokenizer_path(TOKENIZER_FILES[2]),
        limit=2,
    )
    assert sorted(counts_df.select("n_tokens", "over_limit").collect()) == [
        (2, False),
        (3, True),
    ]


def test_rejects_unsupported_vocabulary_format():
    with pytest.raises(ValueError, match="neither"):
        tokens.Encoder("ranks.txt")
