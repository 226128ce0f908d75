"""Credential detection and redaction using only Spark expressions, without a shuffle.

Two detectors scan the full text. *Rules* match known secret formats. The *entropy* detector finds
random-looking strings in any format: it slides a window over every long run of a character class
and reports the run if the Shannon entropy of any window reaches the class's threshold, unless the
run matches the allow-list. Smaller alphabets have lower entropy, so single-case and base32 keys
have their own classes with lower thresholds.

Null and empty texts produce no findings. Everything here is a column expression, so duplicate rows
get identical results and other columns have no effect.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_repeat,
    coalesce,
    concat,
    exists,
    get,
    instr,
    least,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    transform,
    when,
    zip_with,
)

from ordermart.llm.arrays import bind, merge_spans, record, running_totals, slice_array
from ordermart.llm.documents import null_to_empty


class Rule(NamedTuple):
    """A regex for a known secret format. ``group`` captures the secret and must end the match."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


class CharacterClass(NamedTuple):
    """An alphabet with its window size and entropy threshold, in bits per character."""

    kind: str
    alphabet: str
    window: int
    min_entropy: float


RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=8,
    ),
    Rule("access", "AKIA[A-Z0-9]{12,}"),
    Rule("hex", "[0-9a-f]{32,}"),
)

# Random windows have about 3.6, 4.25, 4.0, 4.0 and 3.95 bits per character, respectively.
CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, 32, 3.0),
    CharacterClass(
        "entropy_base64", string.ascii_letters + string.digits + "+/_-", 24, 4.0
    ),
    CharacterClass("entropy_lower", string.ascii_lowercase + string.digits, 24, 3.5),
    CharacterClass("entropy_upper", string.ascii_uppercase + string.digits, 24, 3.5),
    CharacterClass("entropy_base32", string.ascii_uppercase + "234567", 24, 3.4),
)

ALLOW_LIST = (
    "^[^0-9]*$",  # words and identifiers
    "^[0-9]*$",  # plain numbers
    "^[a-z0-9]*[/_-][a-z0-9]*[/_-][a-z0-9/_-]*$",  # paths, slugs and UUIDs
    "^sha(256|384|512)-",  # integrity hashes of scripts and packages
    "(?i)example|placeholder",  # keys from documentation
    "(?i)abcdefgh|01234567",  # sequential characters
)

# Fixed-point scale for sums of count * log2(count), so rounding errors do not accumulate.
_UNITS_PER_BIT = 2**30


def _find_matches(text: Column, pattern: str) -> Column:
    """Return the ``value`` and ``end`` offset of each leftmost, non-overlapping match."""

    def add_offsets(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        lengths = zip_with(
            gaps, matches, lambda gap, value: length(gap) + length(value)
        )
        with_offsets = zip_with(
            matches,
            running_totals(lengths),
            lambda value, end: record(value=value, end=end),
        )
        return when(size(matches) > 0, with_offsets).otherwise(array())

    return bind(regexp_extract_all(text, lit(pattern), 0), add_offsets)


def peak_entropy(candidate: Column, alphabet: str, window: int) -> Column:
    """Return the maximum Shannon entropy, in bits per character, over a string's sliding windows.

    The string must contain only characters from ``alphabet``; the result is null if it is shorter
    than the window. A window's entropy is ``log2(window) - mass / window``, where ``mass`` is the
    sum of ``count * log2(count)``. Each step updates the counts and ``mass`` incrementally, for
    the incoming and outgoing characters only.
    """
    masses = [
        0,
        *(round(n * math.log2(n) * _UNITS_PER_BIT) for n in range(1, window + 1)),
    ]
    increments = lit([after - before for before, after in zip(masses, masses[1:])])

    def compute_min_mass(symbols: Column) -> Column:
        def advance_window(state: Column, i: Column) -> Column:
            counts = state["counts"]
            incoming = symbols[i]
            outgoing = get(symbols, i - window)
            # The first window has no outgoing character. With [] instead of get, Spark's optimizer
            # would treat the decrement as non-nullable and drop the coalesce.
            decrement = coalesce(get(increments, get(counts, outgoing) - 1), lit(0))
            delta = increments[counts[incoming]] - decrement
            mass = state["mass"] + when(incoming == outgoing, 0).otherwise(delta)

            def update_count(count: Column, symbol: Column) -> Column:
                is_incoming = symbol == incoming
                is_outgoing = symbol.eqNullSafe(outgoing)
                return count + is_incoming.cast("int") - is_outgoing.cast("int")

            min_mass = when(i >= window - 1, least(state["lowest"], mass))
            return record(
                counts=transform(counts, update_count), mass=mass, lowest=min_mass
            )

        initial_state = record(
            counts=array_repeat(lit(0), len(alphabet)),
            mass=lit(0).cast("long"),
            lowest=lit(None).cast("long"),
        )
        return aggregate(
            sequence(lit(0), size(symbols) - 1), initial_state, advance_window
        )["lowest"]

    symbols = transform(
        split(candidate, ""), lambda char: instr(lit(alphabet), char) - 1
    )
    return math.log2(window) - bind(symbols, compute_min_mass) / float(
        window * _UNITS_PER_BIT
    )


def _build_finding(
    match: Column, detector_id: int, kind: str, secret: Column, entropy: Column
) -> Column:
    return record(
        start=match["end"] - length(match["value"]),
        detector=lit(detector_id),
        kind=lit(kind),
        end=match["end"],
        secret_start=match["end"] - length(secret),
        entropy=entropy.cast("double"),
    )


def _detect_by_rule(text: Column, detector_id: int, rule: Rule) -> Column:
    def to_finding(match: Column) -> Column:
        value = match["value"]
        secret = (
            regexp_extract(value, rule.pattern, rule.group) if rule.group else value
        )
        return _build_finding(match, detector_id, rule.kind, secret, lit(None))

    return F.filter(
        transform(_find_matches(text, rule.pattern), to_finding),
        lambda finding: finding["end"] - finding["secret_start"] >= rule.min_length,
    )


def _deduplicate_by_span(findings: Column, num_classes: int) -> Column:
    """Drop findings whose span an earlier character class reported. The input must be sorted."""

    def is_first(finding: Column, i: Column) -> Column:
        def is_duplicate(other: Column) -> Column:
            same_span = (other["start"] == finding["start"]) & (
                other["end"] == finding["end"]
            )
            return other["entropy"].isNotNull() & same_span

        return ~exists(
            array(*(get(findings, i - lag) for lag in range(1, num_classes))),
            is_duplicate,
        )

    return F.filter(findings, is_first) if num_classes > 1 else findings


def _detect_by_entropy(
    text: Column,
    detector_id: int,
    char_class: CharacterClass,
    allow_list: Sequence[str],
) -> Column:
    def to_finding(match: Column) -> Column:
        entropy = peak_entropy(match["value"], char_class.alphabet, char_class.window)
        return _build_finding(
            match, detector_id, char_class.kind, match["value"], entropy
        )

    candidates = _find_matches(
        text, f"[{re.escape(char_class.alphabet)}]{{{char_class.window},}}"
    )
    if allow_list:
        allow_pattern = "|".join(f"(?:{pattern})" for pattern in allow_list)
        candidates = F.filter(
            candidates, lambda match: ~match["value"].rlike(allow_pattern)
        )
    return F.filter(
        transform(candidates, to_finding),
        lambda finding: finding["entropy"] >= char_class.min_entropy,
    )


def find_secrets(
    text: Column | str,
    rules: Sequence[Rule] = RULES,
    classes: Sequence[CharacterClass] = CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> Column:
    """Return the findings in a text, ordered by start offset and then by detector, rules first.

    Each finding has a ``kind``, ``start`` and ``end`` (0-based code points, end exclusive), the
    ``secret_start`` offset of the secret itself, and the peak ``entropy`` (null for rules).
    Findings from different detectors may overlap, but a span matched by several character classes
    is reported only by the first. The allow-list regexes suppress only entropy findings; rule
    matches are always kept.
    """
    text = null_to_empty(text)
    findings = [
        *(_detect_by_rule(text, i, rule) for i, rule in enumerate(rules)),
        *(
            _detect_by_entropy(text, i, char_class, allow_list)
            for i, char_class in enumerate(classes, len(rules))
        ),
    ]
    return bind(
        sort_array(concat(*findings)),
        lambda sorted_findings: _deduplicate_by_span(sorted_findings, len(classes)),
    )


def redact(text: Column, findings: Column, marker: str = "[SECRET]") -> Column:
    """Replace each secret in the text with ``marker``, merging overlapping secrets into one.

    Texts without findings, including nulls, are returned unchanged.
    """

    def replace_spans(spans: Column) -> Column:
        starts = concat(array(lit(0)), spans["end"])
        ends = concat(spans["start"], array(length(text)))

        def get_unredacted_segments(characters: Column) -> Column:
            return zip_with(
                starts,
                ends,
                lambda start, end: array_join(slice_array(characters, start, end), ""),
            )

        redacted = array_join(bind(split(text, ""), get_unredacted_segments), marker)
        return when(size(spans) > 0, redacted).otherwise(text)

    spans = bind(
        findings, lambda secrets: merge_spans(secrets["secret_start"], secrets["end"])
    )
    return bind(spans, replace_spans)
