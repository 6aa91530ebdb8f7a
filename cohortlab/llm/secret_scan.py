"""Detect and redact credentials using regex patterns and sliding-window Shannon entropy.

Everything here is a column expression of built-in functions, so a scan needs no shuffle.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    concat,
    decode,
    encode,
    flatten,
    get,
    greatest,
    instr,
    least,
    length,
    lit,
    log2,
    overlay,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from cohortlab.functions.barrier import bind_once
from cohortlab.sources.small import typed_literal


@dataclass(frozen=True)
class SecretPattern:
    """Flags matches of ``pattern`` whose capture ``group`` has at least ``min_length`` chars."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


@dataclass(frozen=True)
class CharacterClass:
    """Flags runs of ``alphabet`` where any ``window`` reaches ``min_bits`` of entropy per char."""

    kind: str
    alphabet: str
    window: int
    min_bits: float

    def __post_init__(self):
        if not 0 < self.window < 256:
            raise ValueError("a window has 1 to 255 characters")

    @property
    def pattern(self) -> str:
        return f"[{re.escape(self.alphabet)}]{{{self.window},}}"


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=6,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", "[0-9a-f]{24,}"),
)

# Each threshold is about two standard deviations below the entropy of a random window.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, 20, 3.0),
    CharacterClass("entropy_upper", string.ascii_uppercase + string.digits, 20, 3.5),
    CharacterClass(
        "entropy_mixed", string.ascii_letters + string.digits + "+/_-", 24, 4.0
    ),
)

# Known high-entropy false positives: UUIDs, numbers, integrity hashes, sample keys that end in
# EXAMPLE, placeholders, alphabets, and names or paths made of words. A pattern exempts only the
# characters that it matches.
ALLOW_LIST = (
    r"\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}",
    r"^[0-9+/_-]+$",
    r"^sha1-(?:\p{XDigit}{40}|[\w+/-]{1,27})",
    r"^sha256-(?:\p{XDigit}{64}|[\w+/-]{1,43})",
    r"^sha384-(?:\p{XDigit}{96}|[\w+/-]{1,64})",
    r"^sha512-(?:\p{XDigit}{128}|[\w+/-]{1,86})",
    r"(?<!\p{Alnum})\p{Alnum}*EXAMPLE(?:KEY)?(?!\p{Alnum})",
    r"(?i:example|placeholder|changeme|redacted)(?:s(?!\p{Alnum}))?",
    r"(?i:abcdefghij(?:klmnopqrstuvwxyz)?|0123456789)",
    r"^(?:[A-Z]?[a-z]{2,}+[0-9]{0,4}+|[A-Z]{2,}+|[/_+-][a-z]?[0-9]{1,4}+|[/_+-])++$",
)

CANDIDATE_PATTERN = "[A-Za-z0-9+/_-]{20,}"
_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


@dataclass(frozen=True)
class SecretScanner:
    """Detects secrets by pattern, and by entropy in the non-allow-listed parts of ``candidates``.

    The allow-list never suppresses a pattern match. Each text is scanned independently and in full,
    so duplicate rows get identical results, other columns are ignored and empty input gives empty
    output.
    """

    shapes: Sequence[SecretPattern] = SECRET_PATTERNS
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES
    allow_list: Sequence[str] = ALLOW_LIST
    candidates: str = CANDIDATE_PATTERN

    def spans(self, text: Column | str = "text") -> Column:
        """Return secret spans as ``array<struct<start, rule, end, kind>>``, empty for null text.

        Offsets are 0-based, in code points, and ``end`` is exclusive. Spans of one kind never
        overlap. They are sorted by start, then by ``rule``: patterns before character classes, each
        in its configured order.
        """
        non_null_text = coalesce(text, lit(""))
        pattern_spans = [
            _find_pattern_spans(non_null_text, spec, rule)
            for rule, spec in enumerate(self.shapes)
        ]
        segments = self._suspects(non_null_text)
        entropy_spans = flatten(
            transform(segments, lambda segment: self._entropy_spans(segment))
        )
        return sort_array(concat(*pattern_spans, entropy_spans))

    def redact(self, text: Column | str = "text", marker: str = "<SECRET>") -> Column:
        """Replace each group of overlapping secret spans with one ``marker``, preserving nulls."""
        original = col(text) if isinstance(text, str) else text

        def apply_redactions(spans: Column) -> Column:
            redacted = _redact_spans(original, spans, marker)
            return when(size(spans) > 0, redacted).otherwise(original)

        return bind_once(self.spans(original), apply_redactions)

    def _suspects(self, text: Column) -> Column:
        """Return ``(start, value)`` for each candidate segment that is not allow-listed."""
        allow_pattern = (
            "|".join(f"(?:{pattern})" for pattern in self.allow_list) or "(?!)"
        )

        def drop_allowed(segments: Column) -> Column:
            return F.filter(
                segments,
                lambda segment: ~segment["value"].rlike(f"^(?:{allow_pattern})$"),
            )

        candidates = drop_allowed(_locate(text, self.candidates))
        remainders = transform(
            candidates,
            lambda match: _split_with_offsets(
                match["value"], allow_pattern, match["start"]
            ),
        )
        return drop_allowed(flatten(remainders))

    def _entropy_spans(self, segment: Column) -> Column:
        def find_class_spans(rule: int, char_class: CharacterClass) -> Column:
            def is_high_entropy(run: Column) -> Column:
                return (
                    max_window_entropy(
                        run["value"], char_class, enough=char_class.min_bits
                    )
                    >= char_class.min_bits
                )

            runs = _locate(segment["value"], char_class.pattern, segment["start"])
            return _to_spans(F.filter(runs, is_high_entropy), rule, char_class.kind)

        rules = enumerate(self.classes, len(self.shapes))
        return concat(
            array(), *(find_class_spans(rule, char_class) for rule, char_class in rules)
        )


def redact_documents(
    docs: DataFrame, scanner: SecretScanner = SecretScanner()
) -> DataFrame:
    """Redact secrets in ``text`` and recompute ``n_chars`` if present. No rows are dropped."""
    redacted_df = docs.withColumn("text", scanner.redact())
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn("n_chars", coalesce(length("text"), "n_chars"))


def max_window_entropy(
    run: Column, char_class: CharacterClass, enough: float = math.inf
) -> Column:
    """Return the maximum window entropy, in bits per character, in a run of ``char_class``.

    A window's entropy is ``log2(w) - mass / w``, where mass is the sum of ``c * log2(c)`` over its
    character counts. Each step changes two counts, so the mass is updated incrementally. Counts are
    stored as the character codes of a string, so one can be replaced without rebuilding the others.
    The scan stops early once the entropy reaches ``enough`` bits.
    """
    masses = [count * math.log2(count or 1) for count in range(char_class.window + 1)]
    mass_deltas = typed_literal(
        [next_mass - mass for mass, next_mass in zip(masses, masses[1:])],
        "array<double>",
    )
    mass_threshold = (math.log2(char_class.window) - enough) * char_class.window

    def make_state(counts: Column, mass: Column, min_mass: Column) -> Column:
        return struct(
            counts.alias("counts"), mass.alias("mass"), min_mass.alias("least")
        )

    def get_count(counts: Column, code: Column) -> Column:
        return F.ascii(substring(counts, code, 1))

    def update_count(counts: Column, code: Column, delta: int) -> Column:
        return overlay(counts, F.char(get_count(counts, code) + delta), code)

    def find_min_mass(codes: Column) -> Column:
        def slide_window(acc: Column, index: Column) -> Column:
            incoming = codes[index]
            outgoing = get(codes, index - char_class.window)

            def add_incoming(counts: Column) -> Column:
                removed_mass = coalesce(
                    mass_deltas[get_count(counts, outgoing)], lit(0.0)
                )
                return make_state(
                    update_count(counts, incoming, 1),
                    acc["mass"]
                    - removed_mass
                    + mass_deltas[get_count(counts, incoming)],
                    when(outgoing.isNotNull(), least(acc["least"], acc["mass"])),
                )

            remaining_counts = coalesce(
                update_count(acc["counts"], outgoing, -1), acc["counts"]
            )
            return when(acc["least"] <= mass_threshold, acc).otherwise(
                bind_once(remaining_counts, add_incoming)
            )

        initial_state = make_state(
            lit("\0" * len(char_class.alphabet)), lit(0.0), lit(None).cast("double")
        )
        indices = sequence(lit(0), size(codes) - 1)
        return aggregate(
            indices,
            initial_state,
            slide_window,
            lambda acc: least(acc["least"], acc["mass"]),
        )

    codes = transform(
        split(run, ""), lambda char: instr(lit(char_class.alphabet), char)
    )
    return F.round(
        math.log2(char_class.window)
        - bind_once(codes, find_min_mass) / char_class.window,
        9,
    )


def _find_pattern_spans(text: Column, spec: SecretPattern, rule: int) -> Column:
    def meets_min_length(match: Column) -> Column:
        captured = regexp_extract(match["value"], spec.pattern, spec.group)
        return length(captured if spec.group else match["value"]) >= spec.min_length

    return _to_spans(
        F.filter(_locate(text, spec.pattern), meets_min_length), rule, spec.kind
    )


def _to_spans(matches: Column, rule: int, kind: str) -> Column:
    return transform(
        matches,
        lambda match: struct(
            match["start"].alias("start"),
            lit(rule).alias("rule"),
            match["end"].alias("end"),
            lit(kind).alias("kind"),
        ),
    )


def _locate(text: Column, pattern: str, offset: Column | int = 0) -> Column:
    """Return ``(start, end, value)`` for each match, computed from match and gap lengths."""

    def build_match(value: Column, end: Column) -> Column:
        start = end + offset - length(value)
        return struct(
            start.alias("start"), (end + offset).alias("end"), value.alias("value")
        )

    def add_offsets(values: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(values))
        lengths = zip_with(gaps, values, lambda gap, value: length(gap) + length(value))
        matches = zip_with(
            values, _prefix_scan(lengths, lambda a, b: a + b), build_match
        )
        return when(size(values) > 0, matches).otherwise(array())

    return bind_once(regexp_extract_all(text, lit(pattern), 0), add_offsets)


def _split_with_offsets(text: Column, pattern: str, offset: Column) -> Column:
    """Split ``text`` on ``pattern`` and return ``(start, value)`` for each segment."""
    starts = concat(array(offset), _locate(text, pattern, offset)["end"])
    return zip_with(
        starts,
        split(text, pattern),
        lambda start, value: struct(start.alias("start"), value.alias("value")),
    )


def _prefix_scan(
    numbers: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Return the inclusive prefix scan of a non-empty array.

    Uses recursive doubling, because building an array by appending is quadratic.
    """

    def scan_level(acc: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return transform(
            acc, lambda x, i: coalesce(combine(get(acc, i - stride), x), x)
        )

    def scan(values: Column) -> Column:
        return aggregate(
            sequence(lit(0), log2(size(values)).cast("int")), values, scan_level
        )

    return bind_once(numbers, scan)


def _redact_spans(text: Column, spans: Column, marker: str) -> Column:
    """Join the text around the spans with ``marker``, using UTF-32 for constant-time indexing."""

    def join_gaps(utf32: Column) -> Column:
        def extract_gap(start: Column, end: Column) -> Column:
            start_byte = coalesce(4 * start, lit(0))
            end_byte = coalesce(4 * end, length(utf32))
            # The decoder strips one leading BOM, so prepend one to preserve any BOM in the text.
            gap_bytes = concat(
                lit(_BYTE_ORDER_MARK),
                utf32.substr(start_byte + 1, end_byte - start_byte),
            )
            return when(
                start.isNull() | end.isNull() | (start < end),
                decode(gap_bytes, "UTF-32"),
            )

        gap_starts = concat(array(lit(None)), _prefix_scan(spans["end"], greatest))
        return array_join(zip_with(gap_starts, spans["start"], extract_gap), marker)

    return bind_once(encode(text, "UTF-32"), join_gaps)
