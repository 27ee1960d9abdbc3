"""Token ids of many texts at once, from a `tokenizers` file."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from farelake.llm.frames import to_list_array, sizes_to_offsets
from farelake.llm.text import utf8_bytes

ID_TYPE = np.dtype("<u4")

# The first bytes, in UTF-8, of the white space characters beyond ASCII.
_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_WORDS_PER_CALL = 256
_MAX_CACHE_BYTES = 24 << 20


class TextEncoder:
    """Gives the ids that the tokenizer gives each whole text, without added special tokens.

    A byte-level tokenizer always starts a token at the space or line break before a word. Texts
    are cut there, and the ids of the first words met, which are the frequent ones, are remembered.
    That is several times faster. Any other kind of tokenizer is handed the texts as they are.
    """

    def __init__(self, definition: str) -> None:
        # A task has one core, on which further threads would only wait for each other.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added = self._tokenizer.get_added_tokens_decoder()
        vocabulary = self._tokenizer.get_vocab()
        splitter = self._tokenizer.pre_tokenizer
        self._by_word = (
            self._tokenizer.normalizer is None
            and isinstance(splitter, pre_tokenizers.ByteLevel)
            and splitter.use_regex
            and not splitter.add_prefix_space
            and vocabulary.keys() >= set(splitter.alphabet())
            and not any(
                t.rstrip or t.content.split() != [t.content] for t in added.values()
            )
        )
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._starts_word = np.arange(256) > ord(" ")
        self._starts_word[list(_SPACE_LEAD_BYTES)] = False
        for token_id, token in added.items():
            self._token_bytes[token_id] = len(token.content.encode())
            self._starts_word[token.content.encode()[0]] = False
        self._known_words = pa.array([], pa.large_string())
        self._known_ids = self._encode_words(self._known_words)

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text."""
        if not self._by_word:
            return [self._ids(text) for text in texts.to_pylist()]
        data, text_offsets = utf8_bytes(texts)
        is_cut = self._word_starts(data)
        # The word after a text's last space belongs to the next text.
        is_cut[text_offsets - 1] = False
        is_cut[text_offsets] = True
        cuts = np.flatnonzero(is_cut)
        words = pc.dictionary_encode(_to_string_array(data, cuts))
        by_word = self._recall_or_encode(words.dictionary).take(words.indices)
        id_offsets = by_word.offsets.to_numpy()[np.searchsorted(cuts, text_offsets)]
        return np.split(by_word.flatten().to_numpy(), id_offsets[1:-1])

    def _ids(self, text: str) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoding.ids, ID_TYPE)

    def _word_starts(self, data: np.ndarray) -> np.ndarray:
        """For every offset, up to the end, whether a space or line break and a word start there."""
        spaces = np.flatnonzero((data[:-1] == ord(" ")) | (data[:-1] == ord("\n")))
        starts = np.zeros(len(data) + 1, bool)
        starts[spaces] = self._starts_word[data[spaces + 1]]
        return starts

    def _recall_or_encode(self, words: pa.Array) -> pa.ListArray:
        """The ids of each of some distinct words."""
        # The known words are many, so it is they that are looked up among the others.
        among_words = pc.index_in(self._known_words, words)
        places = np.full(len(words), -1)
        places[among_words.drop_null().to_numpy()] = pc.indices_nonzero(
            among_words.is_valid()
        )
        is_new = places < 0
        new_words = words.filter(is_new)
        places[is_new] = len(self._known_words) + np.arange(len(new_words))
        ids = pa.concat_arrays([self._known_ids, self._encode_words(new_words)])
        if self._known_words.nbytes + new_words.nbytes + ids.nbytes <= _MAX_CACHE_BYTES:
            self._known_words = pa.concat_arrays([self._known_words, new_words])
            self._known_ids = ids
        return ids.take(places)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode many words in a row, and deal the ids back out by the bytes that they spell."""
        data, offsets = utf8_bytes(words)
        follows_safely = self._word_starts(data)[offsets[:-1]] & (np.diff(offsets) > 1)
        follows_safely[::_WORDS_PER_CALL] = False
        rows = _to_string_array(
            data, np.append(offsets[:-1][~follows_safely], len(data))
        )
        ids = np.concatenate([np.empty(0, ID_TYPE), *map(self._ids, rows.to_pylist())])
        return to_list_array(
            ids, np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), offsets)
        )


def _to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers)
