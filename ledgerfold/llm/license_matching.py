"""Match a text against license templates: find candidates by compression, verify by word diff.

A block of text that contains a template compresses better when zstandard uses that template as a
dictionary, even if the text has been rewrapped or edited. The templates that save the most are then
compared with the block word by word, because licenses that compress similarly can differ in a
single significant word.
"""

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Sequence
from difflib import Match, SequenceMatcher
from typing import NamedTuple

import zstandard

# Every license notice contains one of these cue words. Only the text around them is searched.
CUE_PATTERN = (
    r"(?i)\b(?:(?:un)?licen|copyright|reserved|permission|redistribut|public\W+domain"
    r"|creative\W+commons|apache|[al]?gpl|mpl\b|cc\W+by|cc0)"
)

# Token normalization: map equivalent spellings to a canonical form and drop stop words.
SYNONYMS = {
    "licence": "license",
    "licenced": "licensed",
    "available": "licensed",
    "distributed": "licensed",
    "published": "licensed",
    "released": "licensed",
    "gplv": "gpl",
    "lgplv": "lgpl",
    "agplv": "agpl",
}
STOP_WORDS = frozenset("a an the terms of version v".split())

# Adding or removing one of these words indicates a different license, as does removing a number.
NEGATIONS = frozenset("not no never neither nor".split())
DECISIVE_WORDS = NEGATIONS | frozenset("""
    affero agpl apache bsd commercial gpl isc lesser lgpl library mit mozilla mpl nc nd new
    noderivatives non noncommercial sa sharealike simplified zero
    """.split())

# A candidate template must save at least this fraction of its own size.
MIN_COMPRESSION_SAVING = 0.4
MIN_SIMILARITY = 0.85

_CUE_RE = re.compile(CUE_PATTERN)
_WORD_RE = re.compile(r"[^\W\d_]+|\d+(?:\.\d+)*")

# These settings disable entropy coding of unmatched bytes, so each matched byte saves a full byte.
# Otherwise, noise from entropy coding would mask the savings on short notices.
_COMPRESSION_PARAMS = {
    "strategy": zstandard.STRATEGY_FAST,
    "target_length": 1,
    "min_match": 4,
    "hash_log": 15,
    "window_log": 17,
}


class Template(NamedTuple):
    """The reference text of a notice that grants or withholds a ``license``."""

    license: str
    text: str


class LicenseMatch(NamedTuple):
    """A verified match from ``start`` to ``end``, with the words that differ from the template."""

    license: str
    start: int
    end: int
    saved_bytes: int
    similarity: float
    missing_words: list[str]
    added_words: list[str]


class _Word(NamedTuple):
    spelling: str
    start: int
    end: int


class _CompiledTemplate:
    """A tokenized template and a compressor that uses it as a dictionary."""

    def __init__(self, template: Template) -> None:
        self.license = template.license
        self.words = [word.spelling for word in _tokenize(template.text)]
        content = _as_bytes(self.words)
        self.size = len(content)
        self.compress = _build_compressor(
            zstandard.ZstdCompressionDict(
                content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
            )
        ).compress


class LicenseMatcher:
    """Finds license notices in a text. Built per task because compressors are not serializable."""

    def __init__(self, templates: Sequence[Template]) -> None:
        self._plain = _build_compressor(None)
        # A block extends ``radius`` words on either side of its cue, enough to fit the template.
        # Templates of similar length are grouped so that they share blocks.
        self._by_reach = defaultdict(list)
        for template in map(_CompiledTemplate, templates):
            radius = 1 << int(len(template.words) / MIN_SIMILARITY).bit_length()
            self._by_reach[radius].append(template)

    def findings(self, text: str) -> list[LicenseMatch]:
        """Return matches in text order, resolving overlaps by score, then by compression rank."""
        cue_starts = [cue.start() for cue in _CUE_RE.finditer(text)]
        words = _tokenize(text) if cue_starts else []
        scored_matches = []
        for start in cue_starts:
            cue_index = bisect_left(words, start, key=lambda word: word.start)
            for radius, templates in self._by_reach.items():
                block = slice(max(cue_index - radius, 0), cue_index + radius)
                for candidate, saved_bytes in self._winners(templates, words[block]):
                    scored_matches += _find_template_matches(
                        candidate, saved_bytes, words, block
                    )
        selected, covered_offsets = [], set()
        for _, finding in sorted(scored_matches, key=lambda pair: -pair[0]):
            if covered_offsets.isdisjoint(range(finding.start, finding.end)):
                covered_offsets.update(range(finding.start, finding.end))
                selected.append(finding)
        return sorted(selected, key=lambda finding: finding.start)

    def _winners(
        self, templates: list[_CompiledTemplate], block: list[_Word]
    ) -> list[tuple[_CompiledTemplate, int]]:
        """Return templates that meet the compression threshold, best first, with bytes saved."""
        data = _as_bytes([word.spelling for word in block])
        baseline = len(self._plain.compress(data))
        savings = [
            (template, baseline - len(template.compress(data)))
            for template in templates
        ]
        ranked = sorted(savings, key=lambda pair: -pair[1] / pair[0].size)
        return [
            (template, saved)
            for template, saved in ranked
            if saved >= MIN_COMPRESSION_SAVING * template.size
        ]


def _build_compressor(
    dictionary: zstandard.ZstdCompressionDict | None,
) -> zstandard.ZstdCompressor:
    settings = zstandard.ZstdCompressionParameters(**_COMPRESSION_PARAMS)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=settings)


def _tokenize(text: str) -> list[_Word]:
    matches = ((match[0].lower(), match) for match in _WORD_RE.finditer(text))
    return [
        _Word(SYNONYMS.get(word, word).removesuffix(".0"), *match.span())
        for word, match in matches
        if word not in STOP_WORDS
    ]


def _as_bytes(words: Sequence[str]) -> bytes:
    return f" {' '.join(words)} ".encode()


def _find_template_matches(
    template: _CompiledTemplate, saved_bytes: int, words: list[_Word], block: slice
) -> Iterator[tuple[int, LicenseMatch]]:
    """Yield each template match in the block, scored as matching words minus differing words."""
    tokens = [word.spelling for word in words[block]]
    token_set = set(tokens)
    if sum(word in token_set for word in template.words) < MIN_SIMILARITY * len(
        template.words
    ):
        return
    matcher = SequenceMatcher(None, template.words, tokens, autojunk=False)
    runs = _best_matching_runs(matcher.get_matching_blocks()[:-1])
    if not runs:
        return
    start, stop = runs[0].b, runs[-1].b + runs[-1].size
    matched_in_template = {run.a + offset for run in runs for offset in range(run.size)}
    matched_in_block = {run.b + offset for run in runs for offset in range(run.size)}
    missing = [
        word for i, word in enumerate(template.words) if i not in matched_in_template
    ]
    added = [tokens[i] for i in range(start, stop) if i not in matched_in_block]

    similarity = len(matched_in_template) / (len(template.words) + len(added))
    is_different_license = not DECISIVE_WORDS.isdisjoint(missing + added)
    is_different_license |= any(word[0].isdigit() for word in missing)
    start, stop = block.start + start, block.start + stop
    if (
        similarity >= MIN_SIMILARITY
        and not is_different_license
        and not _is_negated(words, start)
    ):
        span = words[start].start, words[stop - 1].end
        finding = LicenseMatch(
            template.license, *span, saved_bytes, similarity, missing, added
        )
        yield len(matched_in_template) - len(missing) - len(added), finding
    yield from _find_template_matches(
        template, saved_bytes, words, slice(block.start, start)
    )
    yield from _find_template_matches(
        template, saved_bytes, words, slice(stop, block.stop)
    )


def _is_negated(words: list[_Word], index: int) -> bool:
    """Return whether a negation directly precedes the word, with no sentence break in between."""
    previous = words[index - 1]
    return previous.spelling in NEGATIONS and previous.end + 1 == words[index].start


def _best_matching_runs(runs: list[Match]) -> list[Match]:
    """Return the consecutive runs that maximize matched words minus the gaps between them."""
    best_runs, best_score, start, score = [], 0, 0, 0
    for i, run in enumerate(runs):
        gap = run.b - runs[i - 1].b - runs[i - 1].size if i else 0
        if score < gap:
            start, score, gap = i, 0, 0
        score += run.size - gap
        if score >= best_score:
            best_runs, best_score = runs[start : i + 1], score
    return best_runs
