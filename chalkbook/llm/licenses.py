"""License detection in documents using conditional compression.

A block of text compresses much better when the compressor is primed with the license it quotes.
Each candidate block is compressed with every template as a raw zstandard dictionary, and the
templates are ranked by bytes saved. Compression cannot distinguish "version 2" from "version 3",
so shortlisted templates are then verified against the block with a word-level diff.
"""

import math
import re
from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher
from functools import lru_cache
from typing import NamedTuple

import ahocorasick
import zstandard
from pyspark.sql import DataFrame

from chalkbook.llm.license_templates import (
    ALL_RIGHTS_RESERVED,
    LICENSE_KEYWORDS,
    SIGNIFICANT_WORDS,
    STOP_WORDS,
    SYNONYMS,
    LicenseTemplate,
    build_standard_templates,
)
from chalkbook.llm.per_row import (
    compute_columns,
    lower_preserving_offsets,
    sanitized_text,
)

_RESULT_SCHEMA = """license string, findings array<struct<
    license: string, start: int, end: int, bytes_saved: int, missing: array<string>, added: array<string>>>"""

# A block extends from a keyword to its sentence boundaries, up to this many characters in each direction.
_SEARCH_RADIUS = 200
# A template is shortlisted if it ranks near the top, or saves this fraction of the bytes it saves on its own text.
_TOP_RANKS = 8
_WINNING_SHARE = 0.25
# Sliding window strides are multiples of this many words.
_MIN_STRIDE = 16

_WORD_PATTERN = re.compile(r"\d+(?:\.\d+)*|[^\W\d_]+?(?=v\d)|[^\W\d_]+")
_SENTENCE_END_PATTERN = re.compile(r"[.!?]\s(?!\d)|\n[ \t\r]*\n")
_NEGATION_PATTERN = re.compile(r"(?:\bnot|\bnever|\bno longer|n't)(?:\s+\w+){0,2}\s+\Z")


class LicenseMatch(NamedTuple):
    """A detected license, its span in the text, and the words that differ from the template."""

    license: str
    start: int
    end: int
    bytes_saved: int
    missing: list[str]
    added: list[str]


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] | None = None,
    cues: Sequence[str] = LICENSE_KEYWORDS,
    tolerance: float = 0.15,
) -> DataFrame:
    """Scan each document's full text, adding its ``findings`` in text order and its overall ``license``.

    Each finding spans the characters ``text[start:end]``. ``license`` comes from the finding that saved
    the most bytes, with ties going to the earliest; any license grant takes precedence over "all rights
    reserved". Text that is null, empty or has no license gets no findings and a null license. Rows are
    scanned independently, including duplicates, with no shuffle. Existing columns with these names are replaced.

    Args:
        docs: DataFrame with a ``text`` column.
        templates: The templates to search for. Defaults to ``build_standard_templates()``.
        cues: Lowercase substrings that mark the surrounding text as a candidate block.
        tolerance: Maximum number of missing or added words, as a fraction of the template's word count.
    """
    templates = build_standard_templates() if templates is None else list(templates)

    def make_row_fn():
        scanner = LicenseScanner(templates, cues, tolerance)

        def scan(text: str) -> tuple[str | None, list[LicenseMatch]]:
            findings = scanner.findings(text)
            best = max(
                findings,
                key=lambda match: (
                    match.license != ALL_RIGHTS_RESERVED,
                    match.bytes_saved,
                ),
                default=None,
            )
            return best.license if best else None, findings

        return scan

    return docs.withColumns(
        compute_columns(sanitized_text(), _RESULT_SCHEMA, make_row_fn)
    )


class LicenseScanner:
    """Matches license templates against one text at a time."""

    def __init__(
        self,
        templates: Sequence[LicenseTemplate],
        cues: Sequence[str],
        tolerance: float,
    ):
        self._tolerance = tolerance
        self._plain = _build_compressor(None)
        # A short template's savings are hard to detect in a long block, so blocks are scanned in sliding windows
        # two strides wide that overlap by one. Each template uses the smallest stride that fits it.
        self._wordings: dict[int, list[_CompiledTemplate]] = {}
        for compiled in (
            _CompiledTemplate(template, self._plain) for template in templates
        ):
            stride = _MIN_STRIDE * math.ceil(
                (len(compiled.words) + 1) * (1 + tolerance) / _MIN_STRIDE
            )
            self._wordings.setdefault(stride, []).append(compiled)
        self._cues = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for cue in cues:
            self._cues.add_word(cue)
        self._cues.make_automaton()
        self._confirmed = lru_cache(maxsize=4096)(self._rank_and_confirm)

    def findings(self, text: str) -> list[LicenseMatch]:
        """Return the verified matches in a text. When matches overlap, keep the longest and most similar one."""
        lowered = lower_preserving_offsets(text)
        return [
            finding
            for start, end in self._blocks(lowered)
            for finding in self._in_block(lowered, start, end)
        ]

    def _blocks(self, text: str) -> Iterator[tuple[int, int]]:
        cue_spans = []
        for last, length in self._cues.iter(text):
            if cue_spans and last - length - cue_spans[-1][1] <= 2 * _SEARCH_RADIUS:
                cue_spans[-1][1] = last + 1
            else:
                cue_spans.append([last + 1 - length, last + 1])
        for first, last in cue_spans:
            min_start, max_end = max(first - _SEARCH_RADIUS, 0), last + _SEARCH_RADIUS
            start = max(
                (
                    boundary.end()
                    for boundary in _SENTENCE_END_PATTERN.finditer(
                        text, min_start, first
                    )
                ),
                default=min_start,
            )
            boundary = _SENTENCE_END_PATTERN.search(text, last, max_end)
            yield start, boundary.start() if boundary else max_end

    def _in_block(self, text: str, start: int, end: int) -> list[LicenseMatch]:
        tokens = _tokenize(text, start, end)
        words = tuple(_normalize_word(token[0]) for token in tokens)
        candidates = [
            finding._replace(start=offset + finding.start, end=offset + finding.end)
            for stride in self._wordings
            for offset in range(0, max(len(words) - stride, 1), stride)
            for finding in self._confirmed(words[offset : offset + 2 * stride], stride)
        ]
        covered_indices, accepted = set(), []
        for finding in sorted(
            candidates,
            key=lambda match: match.start
            - match.end
            + len(match.missing)
            + 2 * len(match.added),
        ):
            if covered_indices.isdisjoint(range(finding.start, finding.end)):
                covered_indices.update(range(finding.start, finding.end))
                char_start = tokens[finding.start].start()
                char_end = tokens[finding.end - 1].end()
                if not _NEGATION_PATTERN.search(
                    text, max(char_start - _SEARCH_RADIUS, start), char_start
                ):
                    accepted.append(finding._replace(start=char_start, end=char_end))
        return sorted(accepted, key=lambda match: match.start)

    def _rank_and_confirm(
        self, words: tuple[str, ...], stride: int
    ) -> list[LicenseMatch]:
        block = " ".join(words).encode()
        baseline_size = len(self._plain.compress(block))
        savings = [
            (baseline_size - len(template.compressor.compress(block)), template)
            for template in self._wordings[stride]
        ]
        savings.sort(key=lambda pair: -pair[0])
        shortlist = [
            (bytes_saved, template)
            for rank, (bytes_saved, template) in enumerate(savings)
            if rank < _TOP_RANKS or bytes_saved >= _WINNING_SHARE * template.own_saving
        ]
        return [
            match
            for bytes_saved, template in shortlist
            if (match := template.confirm(words, bytes_saved, self._tolerance))
        ]


class _CompiledTemplate:
    """A tokenized template and a compressor that uses it as a dictionary."""

    def __init__(
        self, template: LicenseTemplate, baseline_compressor: zstandard.ZstdCompressor
    ):
        lowered = template.text.lower()
        self.license = template.license
        self.words = tuple(
            _normalize_word(token[0]) for token in _tokenize(lowered, 0, len(lowered))
        )
        content = " ".join(self.words).encode()
        self.compressor = _build_compressor(content)
        self.own_saving = len(baseline_compressor.compress(content)) - len(
            self.compressor.compress(content)
        )

    def confirm(
        self, block: tuple[str, ...], bytes_saved: int, tolerance: float
    ) -> LicenseMatch | None:
        """Locate this template in a block and return a match with word offsets, or None if it differs significantly."""
        max_edits = int(tolerance * len(self.words))
        block_words = set(block)
        if sum(word not in block_words for word in self.words) > max_edits:
            return None
        runs = SequenceMatcher(
            None, self.words, block, autojunk=False
        ).get_matching_blocks()[:-1]
        # Drop isolated word matches far before or after the main match, since they are not part of it.
        while len(runs) > 1 and runs[1].b - runs[0].b > 3 * runs[0].size:
            del runs[0]
        while (
            len(runs) > 1
            and runs[-1].b - runs[-2].b - runs[-2].size > 2 * runs[-1].size
        ):
            del runs[-1]
        if not runs:
            return None
        start, end = runs[0].b, runs[-1].b + runs[-1].size
        matched_indices = {run.a + offset for run in runs for offset in range(run.size)}
        missing = [
            word
            for index, word in enumerate(self.words)
            if index not in matched_indices
        ]
        added = [
            word
            for run, next_run in zip(runs, runs[1:])
            for word in block[run.b + run.size : next_run.b]
        ]
        has_significant_diff = not SIGNIFICANT_WORDS.isdisjoint(missing + added) or any(
            word[0].isdigit() for word in missing
        )
        if has_significant_diff or max(len(missing), len(added)) > max_edits:
            return None
        return LicenseMatch(self.license, start, end, bytes_saved, missing, added)


def _tokenize(lowered: str, start: int, end: int) -> list[re.Match]:
    return [
        token
        for token in _WORD_PATTERN.finditer(lowered, start, end)
        if token[0] not in STOP_WORDS
    ]


def _normalize_word(word: str) -> str:
    return SYNONYMS.get(word, word).removesuffix(".0")


def _build_compressor(dictionary: bytes | None) -> zstandard.ZstdCompressor:
    # Blocks are short, so small tables are enough, and matches as short as four bytes must be found.
    parameters = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_LAZY2,
        window_log=14,
        hash_log=10,
        chain_log=10,
        search_log=4,
        min_match=4,
    )
    if dictionary is None:
        return zstandard.ZstdCompressor(compression_params=parameters)
    # Pad the dictionary because its last eight bytes are not indexed.
    raw_dict = zstandard.ZstdCompressionDict(
        b" " + dictionary + b" " * 8, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    return zstandard.ZstdCompressor(dict_data=raw_dict, compression_params=parameters)
