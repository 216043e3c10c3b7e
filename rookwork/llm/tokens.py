"""Batch tokenization of text shards using a byte-level BPE file from the `tokenizers` library."""

from __future__ import annotations

import json
import os
from functools import cached_property
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers

from rookwork.llm.batches import (
    WHITESPACE,
    byte_lookup_table,
    concat_texts,
    offsets,
    concat_ranges,
    shards,
    slice_by_offsets,
)

# Leading bytes of characters that are, or may be, Unicode whitespace.
_MAYBE_SPACE = WHITESPACE + b"\x1c\x1d\x1e\x1f\xc2\xe1\xe2\xe3"
_LETTERS = byte_lookup_table(bytes(byte for byte in range(128) if chr(byte).isalpha()))
_MEMO_CHUNKS = 1 << 18
_MEMO_BYTES = 1 << 23
_BYTES_AT_ONCE = 1 << 21
_CHUNKS_PER_CALL = 64
# The characters that represent space and line feed in a byte-level vocabulary.
_SPACE, _LINE_FEED = "Ġ", "Ċ"


def default_tokenizer_path() -> str:
    """Return the path of the 50,257-token byte-level vocabulary in the `TOKENIZER_DIR` directory."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class CachingEncoder:
    """Produces the same ids as the tokenizer with `add_special_tokens=False`, but encodes common words only once.

    The tokenizer never merges across the start of a space-prefixed word, or between a letter and a following period or
    comma. Texts are split into chunks at these boundaries, and a bounded cache stores the ids of previously seen
    chunks. The tokenizer file is read at construction time, so executors do not need access to it.
    """

    def __init__(self, path: str) -> None:
        self._definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(self._definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
            "use_regex", True
        )
        if (
            not is_byte_level
            or pre_tokenizer["add_prefix_space"]
            or config["normalizer"]
            or not all(map(_is_chunk_safe, added_tokens))
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")
        self._starts_word = ~byte_lookup_table(
            _MAYBE_SPACE + bytes(token["content"].encode()[0] for token in added_tokens)
        )
        id_to_token = {
            token_id: token for token, token_id in config["model"]["vocab"].items()
        }
        id_to_token |= {
            token["id"]: token["content"].encode().decode("latin-1")
            for token in added_tokens
        }
        tokens = [
            id_to_token.get(token_id, "") for token_id in range(max(id_to_token) + 1)
        ]
        self._sizes = np.array([len(token) for token in tokens], np.int32)
        self._closes = np.array(
            [token.rstrip("\"')]").endswith((".", "!", "?")) for token in tokens]
        )
        self._opens = np.array([token.startswith(_SPACE) for token in tokens])
        self._ends_line = np.array([token.endswith(_LINE_FEED) for token in tokens])
        self._chunks = pa.array([], pa.large_binary())
        self._ids = np.empty(0, np.uint32)
        self._firsts = np.empty(0, np.int64)
        self._counts = np.empty(0, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize texts given as valid UTF-8 bytes; return the concatenated token ids and the per-text offsets."""
        batches = shards([pa.record_batch([texts], ["text"])], _BYTES_AT_ONCE)
        empty = np.empty(0, np.uint32), np.empty(0, np.int64)
        ids, counts = zip(
            empty, *(self._encode_shard(batch["text"]) for batch in batches)
        )
        return np.concatenate(ids), offsets(np.concatenate(counts))

    def sentence_starts(self, ids: np.ndarray) -> np.ndarray:
        """Return the token positions after a line break, or between sentence-ending punctuation and a space."""
        prev_ids, next_ids = ids[:-1], ids[1:]
        return 1 + np.flatnonzero(
            self._ends_line.take(prev_ids)
            | self._closes.take(prev_ids) & self._opens.take(next_ids)
        )

    @cached_property
    def _tokenizer(self) -> tokenizers.Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = tokenizers.Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _encode_shard(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count of each text."""
        data, text_offsets = concat_texts(texts)
        chunk_offsets = self._cuts(np.frombuffer(data, np.uint8), text_offsets)
        if len(self._chunks) > _MEMO_CHUNKS or self._chunks.nbytes > _MEMO_BYTES:
            self._trim()
        n_cached = len(self._chunks)
        dict_encoded = pa.concat_arrays(
            [self._chunks, slice_by_offsets(data, chunk_offsets)]
        ).dictionary_encode()
        # Arrow would otherwise retain its hash table's memory, which the arrays allocated below cannot reuse.
        pa.default_memory_pool().release_unused()
        self._chunks = dict_encoded.dictionary
        self._learn(dict_encoded.dictionary[n_cached:].to_pylist())
        chunk_indices = dict_encoded.indices.to_numpy()[n_cached:]
        counts = self._counts[chunk_indices]
        return self._ids[concat_ranges(self._firsts[chunk_indices], counts)], np.diff(
            offsets(counts)[np.searchsorted(chunk_offsets, text_offsets)]
        )

    def _trim(self) -> None:
        """Evict the newer half of a full cache, since frequent chunks tend to be seen first."""
        n_within_budget = np.searchsorted(
            np.cumsum(pc.binary_length(self._chunks).to_numpy()), _MEMO_BYTES // 2
        )
        n_retained = min(_MEMO_CHUNKS // 2, n_within_budget)
        self._chunks, self._counts = (
            self._chunks[:n_retained],
            self._counts[:n_retained],
        )
        self._ids, self._firsts = (
            self._ids[concat_ranges(self._firsts[:n_retained], self._counts)],
            offsets(self._counts)[:-1],
        )

    def _cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, bool)
        spaces = np.flatnonzero(data[:-1] == ord(" "))
        punctuation = 1 + np.flatnonzero(
            (data[1:] == ord(".")) | (data[1:] == ord(","))
        )
        is_boundary[text_offsets] = is_boundary[
            spaces[self._starts_word[data[spaces + 1]]]
        ] = is_boundary[punctuation[_LETTERS[data[punctuation - 1]]]] = True
        return np.flatnonzero(is_boundary)

    def _learn(self, chunks: list[bytes]) -> None:
        """Tokenize and cache new chunks. Space-prefixed words never merge, so they are concatenated into fewer calls."""
        word_prefixes = {
            b" %c" % byte for byte in np.flatnonzero(self._starts_word).tolist()
        }
        is_word = np.array([chunk[:2] in word_prefixes for chunk in chunks], bool)
        order = np.argsort(~is_word, kind="stable")
        chunks, n_words = [chunks[i] for i in order.tolist()], int(is_word.sum())
        texts = chain(
            map(b"".join, batched(chunks[:n_words], _CHUNKS_PER_CALL)), chunks[n_words:]
        )
        encodings = (
            self._tokenizer.encode_batch_fast(
                [text.decode()], add_special_tokens=False
            )[0]
            for text in texts
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.uint32
        )
        token_offsets = np.searchsorted(
            offsets(self._sizes[ids]), offsets(np.fromiter(map(len, chunks), np.int64))
        )
        inverse_order = np.argsort(order, kind="stable")
        self._firsts = np.append(
            self._firsts, len(self._ids) + token_offsets[:-1][inverse_order]
        )
        self._counts = np.append(self._counts, np.diff(token_offsets)[inverse_order])
        self._ids = np.append(self._ids, ids)


def _is_chunk_safe(added_token: dict) -> bool:
    """Check that no chunk boundary can split the added token or change how it matches."""
    flags = (added_token[flag] for flag in ("lstrip", "rstrip", "single_word"))
    return not any(flags) and not set(added_token["content"]) & set(" .,")
