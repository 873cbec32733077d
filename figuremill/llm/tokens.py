"""Token counts and ids from a ``tokenizers`` (.json) or ``sentencepiece`` (.model) vocabulary.

Texts are split at boundaries that no token crosses, so the tokenizer never has to hold a long text.
Segments repeat heavily, so each worker caches their token ids and encodes only cache misses, in batches
of equal byte size.
"""

import os
from collections.abc import Callable
from functools import cached_property, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from figuremill.llm.frames import with_struct_fields
from figuremill.llm.texts import (
    CASED_WHITESPACE_RULE,
    SPACE,
    TokenisedBlock,
    counts_to_offsets,
    iter_byte_blocks,
    to_list_array,
    map_texts,
    to_binary_array,
    to_utf8_bytes,
)

ENCODING_BLOCK_BYTES = 2**22
_LIBRARY_BATCH_BYTES = 2**12
_MAX_REMEMBERED_BYTES = 2**25
_ID_LIST_TYPE = pa.list_(pa.uint32())
# A splitter is used only if it leaves the token ids of this text unchanged.
_PROBE_TEXT = " It's one of the  best,\tin 2024 : naïve \u0301 words  and\r\n\n 数字 12 345 (a) . New York, U.S. etc.\n"


def _split_on_whitespace(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on whitespace, for vocabularies that discard it."""
    words = TokenisedBlock(texts, CASED_WHITESPACE_RULE)
    return words.strings(), words.bounds


def _split_trailing_punctuation(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on whitespace and between an ASCII letter and a word-final "," or ".", for vocabularies that do both."""
    words = TokenisedBlock(texts, CASED_WHITESPACE_RULE)
    data = np.frombuffer(words.data.lower(), np.uint8)
    ends = words.starts + words.lengths
    prev_byte = data[ends - 2]
    last_byte = data[ends - 1]
    split_indices = np.flatnonzero(
        (prev_byte >= ord("a"))
        & (prev_byte <= ord("z"))
        & ((last_byte == ord(",")) | (last_byte == ord(".")))
    )
    offsets = counts_to_offsets(words.lengths)
    segments = to_binary_array(
        words.data.translate(None, b" "),
        np.insert(offsets, split_indices + 1, offsets[split_indices + 1] - 1),
    )
    return segments.view(pa.string()), words.bounds + np.searchsorted(
        split_indices, words.bounds
    )


def _split_on_single_spaces(
    texts: pa.Array, keep_space: bool
) -> tuple[pa.Array, np.ndarray]:
    """Split at each single space between two visible ASCII characters of the same text."""
    data = np.frombuffer(b"".join(to_utf8_bytes(texts)), np.uint8)
    ends = counts_to_offsets(pc.binary_length(texts).to_numpy())
    is_visible = (data > SPACE) & (data < 0x7F)
    spaces = (
        np.flatnonzero(is_visible[:-2] & (data[1:-1] == SPACE) & is_visible[2:]) + 1
    )
    spaces = spaces[~np.isin(spaces, np.concatenate([ends, ends - 1]))]
    segment_offsets = np.sort(np.concatenate([ends, spaces]))
    text_offsets = np.searchsorted(spaces, ends) + np.arange(len(ends))
    if not keep_space:
        data = np.delete(data, spaces)
        segment_offsets = segment_offsets - np.searchsorted(spaces, segment_offsets)
    return to_binary_array(data, segment_offsets).view(pa.string()), text_offsets


def _split_keeping_spaces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on single spaces and keep them, for vocabularies whose tokens include the leading space."""
    return _split_on_single_spaces(texts, keep_space=True)


def _split_dropping_spaces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on single spaces and drop them, for vocabularies that add a prefix space to every input."""
    return _split_on_single_spaces(texts, keep_space=False)


def _no_split(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    return texts.cast(pa.string()), np.arange(len(texts) + 1)


# Splitters, ordered from finest to coarsest.
_WORD_SPLITTERS = (_split_trailing_punctuation, _split_on_whitespace)
_SPLITTERS = (*_WORD_SPLITTERS, _split_keeping_spaces, _split_dropping_spaces)


class Encoder:
    """Encodes blocks of texts without special tokens, truncation or padding.

    It holds the content of the vocabulary file, so once broadcast it needs no file on the executors.
    """

    def __init__(self, path: str):
        if Path(path).suffix not in (".json", ".model"):
            raise ValueError(f"{path} is neither a .json nor a .model vocabulary")
        self._is_json = Path(path).suffix == ".json"
        self._vocabulary = Path(path).read_bytes()
        self._segments = pa.array([], pa.string())
        self._ids = pa.array([], _ID_LIST_TYPE)

    def _new_tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_buffer(self._vocabulary)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _text_encoder(self) -> Callable[[list[str]], pa.Array]:
        if self._is_json:
            encode = partial(
                self._new_tokenizer().encode_batch_fast, add_special_tokens=False
            )
            return lambda texts: pa.array(
                [encoding.ids for encoding in encode(texts)], _ID_LIST_TYPE
            )
        processor = SentencePieceProcessor(model_proto=self._vocabulary, num_threads=1)
        return lambda texts: pa.array(processor.encode(texts), _ID_LIST_TYPE)

    def _word_encoder(self) -> Callable[[list[str]], pa.Array]:
        """Build an encoder that avoids per-input overhead by joining words with a newline token no word contains."""
        tokenizer = self._new_tokenizer()
        tokenizer.add_special_tokens(["\n"])

        def encode(words: list[str]) -> pa.Array:
            (encoding,) = tokenizer.encode_batch_fast(
                ["\n".join(["", *words, ""])], add_special_tokens=False
            )
            ids = np.array(encoding.ids, np.uint32)
            separator_indices = np.flatnonzero(ids == tokenizer.token_to_id("\n"))
            return to_list_array(
                np.delete(ids, separator_indices),
                separator_indices - np.arange(len(separator_indices)),
            )

        return encode

    @cached_property
    def _encode(self) -> Callable[[list[str]], pa.Array]:
        return (
            self._word_encoder()
            if self._is_json and self.cut in _WORD_SPLITTERS
            else self._text_encoder()
        )

    @cached_property
    def cut(self) -> Callable[[pa.Array], tuple[pa.Array, np.ndarray]]:
        """The finest compatible splitter, which returns a block's segments and each text's offset into them."""
        encode = self._text_encoder()
        for splitter in _SPLITTERS:
            if (
                encode(splitter(pa.array([_PROBE_TEXT]))[0].to_pylist()).values
                == encode([_PROBE_TEXT]).values
            ):
                return splitter
        return _no_split

    def _remember(self, segments: pa.Array) -> np.ndarray:
        """Encode and cache any uncached ``segments``, and return the cache index of every segment."""
        # Common segments tend to appear early, so evict the newest entries first.
        while self._segments.nbytes + self._ids.nbytes > _MAX_REMEMBERED_BYTES:
            n_retained = len(self._segments) * 3 // 4
            self._segments, self._ids = (
                self._segments[:n_retained],
                self._ids[:n_retained],
            )
        dict_encoded = segments.dictionary_encode()
        dict_indices = pc.index_in(self._segments, dict_encoded.dictionary)
        cache_indices = np.full(len(dict_encoded.dictionary), -1)
        cache_indices[dict_indices.drop_null().to_numpy()] = np.flatnonzero(
            dict_indices.is_valid()
        )
        uncached = dict_encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._segments) + np.arange(
            len(uncached)
        )
        new_ids = [
            self._encode(batch.to_pylist())
            for batch in iter_byte_blocks(uncached, _LIBRARY_BATCH_BYTES)
        ]
        self._segments, self._ids = pa.concat_arrays(
            [self._segments, uncached]
        ), pa.concat_arrays([self._ids, *new_ids])
        return cache_indices[dict_encoded.indices.to_numpy()]

    def lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        segments, text_offsets = self.cut(texts)
        cache_indices = self._remember(segments)
        return np.diff(
            counts_to_offsets(self._ids.value_lengths().to_numpy()[cache_indices])[
                text_offsets
            ]
        )

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and the offsets that delimit each text."""
        segments, text_offsets = self.cut(texts)
        cache_indices = self._remember(segments)
        ids = self._ids.take(cache_indices)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[text_offsets].astype(
            np.int64
        )


def count_tokens(docs: DataFrame, vocabulary_path: str, limit: int = 2048) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``over_limit`` columns, without a shuffle.

    The count matches the tokenizer's count for the whole text, with its default handling of special tokens.
    A span without a safe split point is encoded in one piece, however long. A null or empty text has zero
    bytes and tokens. Duplicate rows get identical results, empty input gives empty output, and existing
    columns with the same names are replaced.
    """
    encoder = docs.sparkSession.sparkContext.broadcast(Encoder(vocabulary_path))

    def count_bytes_and_tokens(texts: pa.Array) -> list:
        return [pc.binary_length(texts), encoder.value.lengths(texts)]

    with_counts = with_struct_fields(
        docs,
        map_texts(
            count_bytes_and_tokens, "n_bytes long, n_tokens long", ENCODING_BLOCK_BYTES
        ),
    )
    return with_counts.withColumn("over_limit", F.col("n_tokens") > limit)
