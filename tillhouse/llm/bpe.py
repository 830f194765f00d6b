"""Fast, exact encoding with a byte-level BPE vocabulary from the ``tokenizers`` library.

The tokenizer first splits text into pre-tokens and never merges across them. The last whitespace character
before a visible character always starts a pre-token, regardless of context. Text can therefore be split
there into *chunks*, usually one word each, and each distinct chunk only needs to be encoded once.
"""

import json
import os
import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tillhouse.llm.batches import sizes_to_offsets, broadcast_with_code

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
ID_TYPE = np.dtype("<u4")

_SPLIT_WHITESPACE = b" \t\n\r"
# Possible leading bytes of a UTF-8 whitespace character, plus the "<" that starts a special token.
_NON_WORD_START_BYTES = bytes(range(0x21)) + b"\xc2\xe1\xe2\xe3<"

_CHUNK_BOUNDARY_PATTERN = re.compile(
    b"(?=[%s][^%s])" % (re.escape(_SPLIT_WHITESPACE), re.escape(_NON_WORD_START_BYTES))
)
_IS_SPACE = bytes(byte in _SPLIT_WHITESPACE for byte in range(256))
_IS_WORD_START = bytes(byte not in _NON_WORD_START_BYTES for byte in range(256))

# About 100 MB per Python worker.
_MAX_CACHED_CHUNKS = 690_000
_MAX_CACHED_CHUNK_BYTES = 32
_CHUNKS_PER_CALL = 200


@dataclass(frozen=True)
class EncodedBatch:
    """The concatenated token ``ids`` of a batch of texts.

    Text i spans the chunks from ``first_chunk[i]`` to ``first_chunk[i + 1]``. Chunk j starts at offset
    ``first_byte[j]`` in the concatenated texts and at offset ``first_id[j]`` in ``ids``.
    """

    ids: np.ndarray
    first_chunk: np.ndarray
    first_byte: np.ndarray
    first_id: np.ndarray


class CachingEncoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, caching encoded chunks."""

    def __init__(self, tokenizer_json: str):
        _validate_byte_level_bpe(json.loads(tokenizer_json))
        self._definition = tokenizer_json
        self._known: dict[bytes, bytes] = {}

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already runs one worker per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """The byte length of each token. A byte-level vocabulary represents each byte as one character."""
        return np.array(
            [
                len(self._tokenizer.id_to_token(token_id))
                for token_id in range(self._tokenizer.get_vocab_size())
            ]
        )

    def encode(self, texts: Sequence[bytes]) -> EncodedBatch:
        """Encode a batch of UTF-8 texts."""
        data = b"".join(texts)
        text_offsets = sizes_to_offsets([len(text) for text in texts])
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = (
            _byte_mask(data, _IS_SPACE)[:-1] & _byte_mask(data, _IS_WORD_START)[1:]
        )
        is_boundary[text_offsets - 1] = False
        is_boundary[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)

        buffers = [None, pa.py_buffer(chunk_offsets), pa.py_buffer(data)]
        chunks = pa.Array.from_buffers(
            pa.large_binary(), len(chunk_offsets) - 1, buffers
        ).dictionary_encode()
        distinct_chunks = chunks.dictionary.to_numpy(zero_copy_only=False).tolist()
        _, packed_offsets, packed = (
            pa.array(self._packed_ids(distinct_chunks), pa.large_binary())
            .take(chunks.indices)
            .buffers()
        )
        id_offsets = (
            np.frombuffer(packed_offsets, np.int64, len(chunk_offsets))
            // ID_TYPE.itemsize
        )
        return EncodedBatch(
            np.frombuffer(packed, ID_TYPE, id_offsets[-1]),
            np.searchsorted(chunk_offsets, text_offsets),
            chunk_offsets,
            id_offsets,
        )

    def count_chunks(self, text: bytes) -> tuple[list[bytes], list[int]]:
        """Return the chunks of a short UTF-8 text and the token count of each."""
        chunks = list(filter(None, _CHUNK_BOUNDARY_PATTERN.split(text)))
        return chunks, [
            len(packed) // ID_TYPE.itemsize for packed in self._packed_ids(chunks)
        ]

    def _packed_ids(self, chunks: list[bytes]) -> list[bytes]:
        encoded = list(map(self._known.get, chunks))
        if None not in encoded:
            return encoded
        cache_misses = [i for i, packed in enumerate(encoded) if packed is None]
        for i, packed in zip(
            cache_misses, self._encode_anew([chunks[i] for i in cache_misses])
        ):
            encoded[i] = packed
            if len(chunks[i]) <= _MAX_CACHED_CHUNK_BYTES:
                self._known[chunks[i]] = packed
        if len(self._known) > _MAX_CACHED_CHUNKS:
            # Evict the newest entries first, since frequent chunks tend to be cached early.
            for _ in range(len(self._known) - _MAX_CACHED_CHUNKS * 3 // 4):
                self._known.popitem()
        return encoded

    def _encode_anew(self, chunks: list[bytes]) -> list[bytes]:
        """Encode uncached chunks. Concatenating them where boundaries are preserved halves the tokenizer's work."""
        starts = [
            i
            for i, chunk in enumerate(chunks)
            if not i % _CHUNKS_PER_CALL or not _CHUNK_BOUNDARY_PATTERN.match(chunk)
        ]
        strings = [
            b"".join(chunks[start:end]).decode()
            for start, end in pairwise([*starts, len(chunks)])
        ]
        encodings = self._tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), ID_TYPE
        )
        id_offsets = np.searchsorted(
            sizes_to_offsets(self._token_bytes[ids]),
            sizes_to_offsets([len(chunk) for chunk in chunks]),
        )
        packed = ids.tobytes()
        return [
            packed[start:end]
            for start, end in pairwise((id_offsets * ID_TYPE.itemsize).tolist())
        ]


def broadcast_encoder(
    spark: SparkSession, path: str | None = None
) -> Broadcast[CachingEncoder]:
    """Broadcast an encoder for the vocabulary at ``path``, defaulting to the one in ``$TOKENIZER_DIR``.

    The file only needs to exist on the driver.
    """
    if path is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                f"name a tokenizer file, or set TOKENIZER_DIR to the folder of {DEFAULT_VOCABULARY}"
            )
        path = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    with open(path, encoding="utf-8") as file:
        return broadcast_with_code(spark, CachingEncoder(file.read()))


def _byte_mask(data: bytes, lookup_table: bytes) -> np.ndarray:
    return np.frombuffer(data.translate(lookup_table), bool)


def _validate_byte_level_bpe(config: dict) -> None:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    splits_on_whitespace = pre_tokenizer.get(
        "type"
    ) == "ByteLevel" and pre_tokenizer.get("use_regex", True)
    modifies_text = config.get("normalizer") or pre_tokenizer.get("add_prefix_space")
    has_unsupported_tokens = any(
        token["lstrip"]
        or token["rstrip"]
        or not re.fullmatch("<[!-~]*", token["content"])
        for token in config.get("added_tokens", [])
    )
    if not splits_on_whitespace or modifies_text or has_unsupported_tokens:
        raise ValueError(
            "the tokenizer must be a byte-level BPE that leaves its text and white space as they are"
        )
