"""Load byte-level BPE vocabularies in the ``tokenizers`` JSON format and pre-tokenize text into words."""

import json
import os
import re
from collections.abc import Callable, Iterator
from pathlib import Path
from typing import Any, TypeVar

from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from chalkbook.llm.merging import MergeTable

Result = TypeVar("Result")

# By default, each worker caches results for at most this many short chunks (about 30 MB).
_MAX_CACHE_ENTRIES = 170_000
_MAX_CACHED_CHUNK_CHARS = 40

# A chunk ends after a Latin letter followed by an ASCII non-letter, or before the last whitespace ahead
# of a word. All supported pre-tokenizers split there, so a chunk's tokens do not depend on its context.
_LATIN = "[A-Za-zÀ-ÖØ-öø-ÿ]+"
_CHUNK_PATTERN = re.compile(rf"[ \n]?{_LATIN}(?=[\x00-@])|.+?(?=[ \n]\S|\Z)", re.DOTALL)
_PLAIN_WORD_PATTERN = re.compile(f" ?{_LATIN}")

# Normalizer and pre-tokenizer steps that respect those chunk boundaries, with their required settings.
_SUPPORTED_STEPS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "ByteLevel", "add_prefix_space": False},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
)
_UNSUPPORTED_MODEL_OPTIONS = ("dropout", "continuing_subword_prefix", "ignore_merges")
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def read_tokenizer_definition(path: str) -> dict[str, Any]:
    """Read and validate a tokenizer file. Raises ValueError if its behavior cannot be reproduced exactly."""
    definition = json.loads(Path(path).read_text(encoding="utf-8"))
    model = definition["model"]
    steps = [
        *_flatten_steps(definition["normalizer"]),
        *_flatten_steps(definition["pre_tokenizer"]),
    ]
    unsupported = [
        *(
            step["type"]
            for step in steps
            if not any(known.items() <= step.items() for known in _SUPPORTED_STEPS)
        ),
        *(
            step["type"]
            for step in _flatten_steps(definition["decoder"])
            if step["type"] != "ByteLevel"
        ),
        *(option for option in _UNSUPPORTED_MODEL_OPTIONS if model.get(option)),
        *(
            option
            for token in definition["added_tokens"]
            for option in _UNSUPPORTED_TOKEN_OPTIONS
            if token[option]
        ),
    ]
    is_byte_level = any(step["type"] == "ByteLevel" for step in steps)
    if (
        model["type"] != "BPE"
        or not is_byte_level
        or not model["vocab"].keys() >= build_char_to_byte_map().keys()
    ):
        unsupported.append("a model other than byte-level BPE")
    if not any(step["type"] == "Split" or step.get("use_regex") for step in steps):
        unsupported.append("merges across words")
    if unsupported:
        raise ValueError(f"{path} uses what is not supported: {', '.join(unsupported)}")
    return definition


def build_char_to_byte_map() -> dict[str, int]:
    """Map each character of the byte-level alphabet to the byte it encodes."""
    # Printable Latin-1 bytes map to themselves; the rest are assigned code points starting at 256.
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and chr(byte) != " "
    ]
    non_printable = sorted(set(range(256)) - set(printable))
    return {chr(byte): byte for byte in printable} | {
        chr(256 + i): byte for i, byte in enumerate(non_printable)
    }


class Vocabulary:
    """A tokenizer's token IDs, merge ranks, and normalization and pre-tokenization steps."""

    def __init__(self, definition: dict[str, Any]):
        model = definition["model"]
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        ids = model["vocab"]
        word_suffix = model.get("end_of_word_suffix") or ""
        self.merges = MergeTable(
            (ids[left], ids[right], ids[left + right]) for left, right in pairs
        )
        self._byte_values = build_char_to_byte_map()
        alphabet = sorted(self._byte_values, key=self._byte_values.get)
        self._inner, self._final = (
            [ids[char + suffix] for char in alphabet] for suffix in ("", word_suffix)
        )
        self._lowers = any(
            step["type"] == "Lowercase"
            for step in _flatten_steps(definition["normalizer"])
        )
        self._drops_spaces = any(
            step["type"] == "Split"
            for step in _flatten_steps(definition["pre_tokenizer"])
        )
        self._specials = {
            token["content"]: token["id"] for token in definition["added_tokens"]
        }
        longest_first = sorted(self._specials, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        # The library is only needed for its Unicode tables, so load it with no vocabulary or merges.
        tokenizer = Tokenizer.from_str(
            json.dumps(definition | {"model": model | {"vocab": {}, "merges": []}})
        )
        self._normalize = (
            tokenizer.normalizer.normalize_str if definition["normalizer"] else str
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str

    def chunks(self, text: str) -> list[str]:
        """Split text into special tokens and word-sized chunks that can be tokenized independently."""
        chunks = []
        for part in self._special.split(text):
            chunks += [part] if part in self._specials else _CHUNK_PATTERN.findall(part)
        return chunks

    def words(self, chunk: str) -> list[list[int]]:
        """Return the unmerged token IDs of each word in a chunk: one per byte, or one for a special token."""
        if chunk in self._specials:
            return [[self._specials[chunk]]]
        # Fast path: most chunks are a single word that needs no Unicode tables.
        if _PLAIN_WORD_PATTERN.fullmatch(chunk):
            word = chunk.lstrip() if self._drops_spaces else chunk
            return [self._symbols((word.lower() if self._lowers else word).encode())]
        words = self._split(self._normalize(chunk))
        return [
            self._symbols(bytes(map(self._byte_values.get, word))) for word, _ in words
        ]

    def _symbols(self, word: bytes) -> list[int]:
        symbols = [self._inner[byte] for byte in word]
        symbols[-1] = self._final[word[-1]]
        return symbols


def make_chunk_processor(
    spark: SparkSession,
    path: str,
    compute: Callable[[Vocabulary, str], Result],
    cache_size: int = _MAX_CACHE_ENTRIES,
) -> Callable[[], Callable[[str], Iterator[Result]]]:
    """Return a factory that tasks call to get a function applying ``compute`` to each chunk of a text.

    The tokenizer file is read once and broadcast. Workers reuse their copy of a broadcast across
    tasks, so it also holds a per-worker cache of up to ``cache_size`` results.
    """
    broadcast = spark.sparkContext.broadcast(
        {"definition": json.dumps(read_tokenizer_definition(path))}
    )

    def create_processor() -> Callable[[str], Iterator[Result]]:
        worker_state = broadcast.value
        if "memo" not in worker_state:
            worker_state["memo"] = _ChunkCache(
                Vocabulary(json.loads(worker_state["definition"])), compute, cache_size
            )
        cache = worker_state["memo"]
        return lambda text: map(cache.__getitem__, cache.vocabulary.chunks(text))

    return create_processor


class _ChunkCache(dict):
    def __init__(
        self,
        vocabulary: Vocabulary,
        compute: Callable[[Vocabulary, str], Any],
        capacity: int,
    ):
        super().__init__()
        self.vocabulary = vocabulary
        self._compute = compute
        self._capacity = capacity

    def __missing__(self, chunk: str) -> Any:
        result = self._compute(self.vocabulary, chunk)
        if len(chunk) <= _MAX_CACHED_CHUNK_CHARS:
            if len(self) >= self._capacity:
                # Frequent words tend to be cached early, so evict the newest entries.
                for _ in range(self._capacity // 3 + 1):
                    self.popitem()
            self[chunk] = result
        return result


def _flatten_steps(component: dict[str, Any] | None) -> list[dict[str, Any]]:
    if component is None:
        return []
    children = component.get("normalizers") or component.get("pretokenizers")
    return (
        [step for child in children for step in _flatten_steps(child)]
        if children
        else [component]
    )
