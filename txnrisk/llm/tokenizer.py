"""Word-by-word BPE tokenisation that produces the same ids as encoding the full text.

BPE never merges across pre-token boundaries, so text can be split at any of them and each distinct
word only needs to be encoded once. Encoding is delegated to ``tokenizers``.
"""

import codecs
import json
import os
import re
import string
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from txnrisk.llm.arrays import to_binary_array, lengths_to_offsets, get_string_buffers
from txnrisk.llm.texts import split_words
from txnrisk.llm.word_table import WordTable, fits_key

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"

# Token ids are stored in binary columns with this dtype, readable with ``numpy.frombuffer``.
TOKEN_ID = np.dtype("<u4")

WORDS_PER_CALL = 1_024
CACHED_WORDS = 1_000_000

# Byte-level vocabularies map visible bytes to themselves and the rest to code points from U+0100.
NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
]
BYTE_TO_UNICODE = "".join(
    chr(256 + NON_PRINTABLE_BYTES.index(byte) if byte in NON_PRINTABLE_BYTES else byte)
    for byte in range(256)
)
# Latin letters with an optional leading space, which always form a single byte-level pre-token.
PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ÿ]+$"

# Normalisers that apply to each word independently, and the split pattern that drops whitespace.
WORDWISE_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
SPACELESS_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(folder, name)


class WordTokenizer:
    """Wrap a ``tokenizer.json`` with truncation, padding and special token insertion disabled.

    Only plain byte-level BPE and BPE that drops whitespace are supported. Other tokenizers are
    rejected because a word's encoding may depend on its context. Special tokens that appear in the
    text are mapped to their ids.
    """

    def __init__(self, path: str):
        config_json = Path(path).read_text(encoding="utf-8")
        config = json.loads(config_json)
        self.keeps_spaces = _preserves_whitespace(config)
        self.decoder = (config["decoder"] or {}).get("type")
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]), key=len
        )
        self._specials = "|".join(map(re.escape, reversed(special_tokens)))
        self._library = Tokenizer.from_str(config_json)
        self._library.no_truncation()
        self._library.no_padding()
        self._borders = _build_pretoken_boundary_table()
        self._cache: tuple[WordTable, pa.Array] | None = None

    @property
    def vocabulary(self) -> dict[str, int]:
        return self._library.get_vocab()

    def token_texts(self) -> list[str]:
        """Return the decoded text of each token, ordered by id."""
        ids = range(self._library.get_vocab_size())
        return [
            self._library.decode([token_id], skip_special_tokens=False)
            for token_id in ids
        ]

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into words, returning them as UTF-8 bytes with each text's word offsets."""
        data, offsets = get_string_buffers(texts)
        if not self.keeps_spaces:
            return split_words(data, offsets)[:2]

        boundary_flags = self._borders.take(data[:-1].astype(np.uint16) << 8 | data[1:])
        split_mask = np.zeros(len(data) + 1, np.uint8)
        split_mask[1:-1] = boundary_flags & 1
        split_mask[:-2] |= boundary_flags >> 1
        # Ignore byte pairs that span two texts. Special tokens also act as text boundaries.
        special_spans = self._special_spans(texts, data, offsets)
        text_boundaries = np.concatenate([offsets, special_spans.ravel()])
        split_mask[text_boundaries - 1] = 0
        for start, end in special_spans:
            split_mask[start:end] = 0
        split_mask[text_boundaries] = 1
        split_offsets = np.flatnonzero(split_mask.view(bool))
        return to_binary_array(data, split_offsets), np.searchsorted(
            split_offsets, offsets
        )

    def encode(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each word."""
        if not self.keeps_spaces:
            return self._through_all_steps(words)
        is_plain = pc.match_substring_regex(
            words.cast(pa.large_string()), PLAIN_WORD_PATTERN
        )
        is_other = ~is_plain.to_numpy(zero_copy_only=False)
        plain = words.filter(is_plain)
        other = words.filter(is_other)
        ids = pa.concat_arrays(
            [self._through_merges(plain), self._through_all_steps(other)]
        )
        return ids.take(pc.inverse_permutation(np.argsort(is_other, kind="stable")))

    def encode_cached(self, words: pa.Array) -> pa.Array:
        """Encode distinct words like ``encode``, caching short ones. The cache resets when full."""
        if self._cache is None or len(self._cache[1]) == CACHED_WORDS:
            self._cache = WordTable(CACHED_WORDS), pa.array([], pa.large_binary())
        table, cached_ids = self._cache
        indices = table.look_up(words)
        misses = np.flatnonzero(indices < 0)
        misses = misses[np.argsort(~fits_key(words)[misses], kind="stable")]
        indices[misses] = len(cached_ids) + np.arange(len(misses))
        ids = pa.concat_arrays([cached_ids, self.encode(words.take(misses))])

        to_cache = misses[fits_key(words)[misses]][: CACHED_WORDS - len(cached_ids)]
        table.add(words.take(to_cache), indices[to_cache])
        self._cache = table, ids[: len(cached_ids) + len(to_cache)]
        return ids.take(indices)

    def _through_all_steps(self, words: pa.Array) -> pa.Array:
        ids = [np.zeros(0, TOKEN_ID)]
        lengths = [np.zeros(0, np.int64)]
        for start in range(0, len(words), WORDS_PER_CALL):
            batch = _strings(words[start : start + WORDS_PER_CALL])
            encoded = self._library.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoded.ids, TOKEN_ID))
            lengths.append(
                np.bincount(np.array(encoded.word_ids, int), minlength=len(batch))
            )
        return to_binary_array(
            np.concatenate(ids), lengths_to_offsets(np.concatenate(lengths))
        )

    def _through_merges(self, pre_tokens: pa.Array) -> pa.Array:
        """Encode pre-tokens with only the BPE model, which is much faster than the full pipeline."""
        data, offsets = get_string_buffers(pre_tokens)
        mapped_text, _ = codecs.charmap_decode(
            data.tobytes(), "strict", BYTE_TO_UNICODE
        )
        apply_bpe = self._library.model.tokenize
        ids = []
        token_offsets = [0]
        for start, end in pairwise(offsets.tolist()):
            ids += [token.id for token in apply_bpe(mapped_text[start:end])]
            token_offsets.append(len(ids))
        return to_binary_array(np.array(ids, TOKEN_ID), np.array(token_offsets))

    def _special_spans(
        self, texts: pa.Array, data: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        spans = []
        if self._specials:
            pattern = re.compile(self._specials.encode())
            matching_rows = pc.indices_nonzero(
                pc.match_substring_regex(texts, self._specials)
            )
            for row in matching_rows.to_pylist():
                spans += [
                    match.span()
                    for match in pattern.finditer(data, *offsets[row : row + 2])
                ]
        return np.array(spans, np.int64).reshape(-1, 2)


def gather_token_ids(
    word_token_ids: pa.Array, word_indices: pa.Array | np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Gather token ids by word index, returning the flattened ids and each text's offsets."""
    data, word_offsets = get_string_buffers(word_token_ids.take(word_indices))
    return data.view(TOKEN_ID), word_offsets[offsets] // TOKEN_ID.itemsize


def _strings(words: pa.Array) -> list[str]:
    return words.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()


def _preserves_whitespace(config: dict) -> bool:
    """Return whether the tokenizer preserves whitespace, or raise ``ValueError`` if unsupported."""

    def get_steps(section: str, list_key: str) -> list[dict]:
        return (
            config[section].get(list_key, [config[section]]) if config[section] else []
        )

    normalizers = get_steps("normalizer", "normalizers")
    is_plain = not config["model"].get("dropout") and not any(
        any(token[flag] for flag in ("lstrip", "rstrip", "single_word"))
        or re.search(rf"\s|{PLAIN_WORD_PATTERN}", token["content"])
        for token in config["added_tokens"]
    )
    match get_steps("pre_tokenizer", "pretokenizers"):
        case [{"type": "ByteLevel", "add_prefix_space": False} as step]:
            if is_plain and not normalizers and step.get("use_regex", True):
                return True
        case [
            {
                "type": "Split",
                "behavior": "Removed",
                "invert": True,
                "pattern": {"Regex": pattern},
            },
            {"type": "ByteLevel", "add_prefix_space": False},
        ]:
            is_wordwise = all(step in WORDWISE_NORMALIZERS for step in normalizers)
            if is_plain and is_wordwise and pattern == SPACELESS_PATTERN:
                return False
    raise ValueError("This tokenizer cannot be applied word by word")


def _build_pretoken_boundary_table() -> np.ndarray:
    """Build a lookup table of pre-token boundary flags for every byte pair.

    Flag 1 means a pre-token always starts at the second byte, and flag 2 at the first. Ambiguous
    pairs, such as after an apostrophe or between non-ASCII letters, are not flagged and are left
    for ``tokenizers`` to split.
    """
    category = np.zeros(256, int)
    for category_id, chars in enumerate(
        (string.ascii_letters, string.digits, string.punctuation), 1
    ):
        category[list(chars.encode())] = category_id
    byte = np.arange(256)
    is_space = np.isin(byte, list(string.whitespace.encode()))
    # All non-ASCII whitespace starts with one of these four UTF-8 lead bytes.
    is_visible = (category > 0) | (byte >= 0xC0) & ~np.isin(
        byte, [0xC2, 0xE1, 0xE2, 0xE3]
    )

    first, second = np.divmod(np.arange(256 * 256), 256)
    is_last_space = is_space[first] & is_visible[second]
    category_changes = (
        (category[second] > 0)
        & (category[second] != category[first])
        & (first != ord("'"))
    )
    is_boundary = (category[first] > 0) & (
        is_space[second] | category_changes
    ) | is_last_space & (first != ord(" "))
    return (is_boundary + 2 * is_last_space).astype(np.uint8)
