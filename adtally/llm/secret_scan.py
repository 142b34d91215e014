"""Detect secrets in text with regex rules and entropy checks, using only DataFrame functions.

All expressions are row-level, so a scan requires no shuffle.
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
    array_compact,
    array_join,
    ceil,
    coalesce,
    col,
    concat,
    element_at,
    greatest,
    instr,
    lit,
    make_valid_utf8,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from adtally.functions.columns import evaluate_once

ENTROPY = "entropy"


@dataclass(frozen=True)
class Rule:
    """A regex rule for a known secret format, with a minimum length for capture group ``group``."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0

    def accepts(self, match: Column) -> Column:
        """Check the minimum length. A rejected match still suppresses overlapping matches."""
        return (
            F.length(regexp_extract(match, self.pattern, self.group)) >= self.min_length
        )


@dataclass(frozen=True)
class CharacterClass:
    """An alphabet and its entropy threshold: ``min_bits`` over any ``window`` characters."""

    alphabet: str
    window: int
    min_bits: float

    @property
    def pattern(self) -> str:
        """Regex matching tokens of at least ``window`` characters from the alphabet."""
        return f"[{re.escape(self.alphabet)}]{{{self.window},}}"


RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    Rule("access", "AKIA[A-Z0-9]{16,}"),
    Rule("hex", "[0-9a-f]{24,}"),
)

# Hexadecimal, uppercase keys, and standard or URL-safe base64. Each threshold is about two
# standard deviations below the entropy of a random window.
CLASSES = (
    CharacterClass(string.hexdigits, window=24, min_bits=3.1),
    CharacterClass(string.ascii_uppercase + string.digits, window=20, min_bits=3.5),
    CharacterClass(
        string.ascii_letters + string.digits + "+/_-", window=24, min_bits=4.0
    ),
)

# Known false positives of the entropy check.
ALLOW_LIST = (
    # Numbers and single-case or capitalized words.
    r"^(?:[0-9]+|[A-Z]+|[A-Z]?[a-z]+)$",
    # Identifiers, paths and slugs made of words and numbers.
    r"^[/_-]*+(?:(?:[a-z]*+(?:[A-Z][a-z]{2,}+)*+|[A-Z]++|[A-Z][a-z])[0-9]*+(?:[/_+-]++|$))++$",
    # UUIDs.
    r"(?i)^[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}$",
    # Subresource integrity digests.
    r"^sha(?:1|256|384|512)-",
    # Placeholders and sequential characters.
    r"(?i)example|placeholder|changeme|xxxxxx|abcdefgh|0123456789",
)


def secret_spans(
    text: Column,
    rules: Sequence[Rule] = RULES,
    classes: Sequence[CharacterClass] = CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
    measure: Callable[[Column], Column] = F.length,
) -> Column:
    """Return an array of (``kind``, ``start``, ``end``) spans, sorted by start, then rule order.

    Offsets are zero-based, in units of ``measure`` (code points by default); ends are exclusive.
    Every accepted rule match is reported. A high-entropy token adds a span of kind ``entropy``,
    unless it contains an ``allow_list`` match or an earlier span covers it.
    Null and empty texts have no spans.
    """
    text = coalesce(text, lit(""))
    allow_regex = "|".join(f"(?:{pattern})" for pattern in allow_list) or "(?!)"

    def make_predicate(char_class: CharacterClass) -> Callable[[Column], Column]:
        return lambda token: ~token.rlike(allow_regex) & has_random_window(
            token, char_class
        )

    detectors = [(rule.kind, rule.pattern, rule.accepts) for rule in rules]
    detectors += [
        (ENTROPY, char_class.pattern, make_predicate(char_class))
        for char_class in classes
    ]
    span_arrays = [
        _find_matches(text, rank, *detector, measure)
        for rank, detector in enumerate(detectors)
    ]
    return evaluate_once(sort_array(concat(*span_arrays)), _drop_covered_spans)


def has_random_window(token: Column, char_class: CharacterClass) -> Column:
    """Check whether any sliding window of ``token`` reaches the class's entropy threshold.

    ``token`` must contain only characters of the class. With character counts c, a window of size
    w has log2(w) - sum(c * log2(c)) / w bits of Shannon entropy. The sum is updated incrementally:
    each step adds one character and removes one, so only two terms change.
    """
    width = char_class.window
    max_total = width * (math.log2(width) - char_class.min_bits) + 1e-9
    terms = [count * math.log2(max(count, 1)) for count in range(width + 2)]
    term_deltas = lit([curr - prev for prev, curr in zip(terms, terms[1:])])

    def make_state(counts: Column, total: Column, found: Column) -> Column:
        return struct(
            counts.alias("counts"), total.alias("total"), found.alias("found")
        )

    def scan_windows(symbols: Column) -> Column:
        def advance_window(state: Column, index: Column) -> Column:
            incoming = symbols[index]
            outgoing = when(index >= width, symbols[index - width]).otherwise(0)
            retained_count = state.counts[incoming] - (incoming == outgoing).cast("int")
            total = (
                state.total
                - term_deltas[state.counts[outgoing] - 1]
                + term_deltas[retained_count]
            )
            counts = transform(
                state.counts,
                lambda count, i: count
                + (i == incoming).cast("int")
                - (i == outgoing).cast("int"),
            )
            found = (index >= width - 1) & (total <= max_total)
            return when(state.found, state).otherwise(make_state(counts, total, found))

        # Initialize the window with padding (symbol 0), which the first characters evict.
        initial_counts = lit([width] + [0] * len(char_class.alphabet))
        initial_state = make_state(initial_counts, lit(terms[width]), lit(False))
        return aggregate(
            sequence(lit(0), size(symbols) - 1), initial_state, advance_window
        ).found

    alphabet = lit(char_class.alphabet)
    return evaluate_once(
        transform(split(token, ""), lambda char: instr(alphabet, char)), scan_windows
    )


def scan_secrets(docs: DataFrame, **options) -> DataFrame:
    """Add a ``secrets`` column with the ``secret_spans`` of each full text, keeping all rows."""
    return docs.withColumn("secrets", secret_spans(col("text"), **options))


def redact_secrets(docs: DataFrame, mask: str = "[REDACTED]", **options) -> DataFrame:
    """Replace each secret in ``text`` with ``mask``, merging overlapping spans.

    Texts without secrets (including nulls) and all other columns are unchanged.
    """
    text = make_valid_utf8("text")

    def apply_mask(spans: Column, max_ends: Column, text_bytes: Column) -> Column:
        def mask_span(span: Column, index: Column) -> Column:
            gap = substring(
                text_bytes, max_ends[index] + 1, span.start - max_ends[index]
            ).cast("string")
            return when(span.start >= max_ends[index], concat(gap, lit(mask)))

        suffix = substring(
            text_bytes, element_at(max_ends, -1) + 1, F.length(text_bytes)
        ).cast("string")
        return concat(array_join(transform(spans, mask_span), ""), suffix)

    def redact(spans: Column) -> Column:
        # Slice by byte offset to avoid counting characters from the start of the text.
        inputs = struct(
            _running_max_end(spans).alias("reach"), text.cast("binary").alias("raw")
        )
        redacted_text = evaluate_once(
            inputs, lambda args: apply_mask(spans, args.reach, args.raw)
        )
        return when(size(spans) > 0, redacted_text).otherwise(col("text"))

    spans = secret_spans(col("text"), measure=octet_length, **options)
    return docs.withColumn("text", evaluate_once(spans, redact))


def _find_matches(
    text: Column,
    rank: int,
    kind: str,
    pattern: str,
    predicate: Callable[[Column], Column],
    measure: Callable[[Column], Column],
) -> Column:
    """Return spans for the matches of ``pattern`` that satisfy ``predicate``.

    Offsets are the cumulative lengths of the preceding gaps and matches.
    """

    def locate_matches(matches: Column) -> Column:
        def build_spans(ends: Column) -> Column:
            def build_span(match: Column, index: Column) -> Column:
                end = ends[index + 1]
                fields = {
                    "start": end - measure(match),
                    "rank": rank,
                    "kind": kind,
                    "end": end,
                }
                columns = [lit(value).alias(name) for name, value in fields.items()]
                return when(predicate(match), struct(*columns))

            return array_compact(transform(matches, build_span))

        gaps = F.slice(split(text, pattern), 1, size(matches))
        lengths = zip_with(
            gaps, matches, lambda gap, match: measure(gap) + measure(match)
        )
        ends = _prefix_scan(lengths, lambda acc, length: acc + length)
        return when(size(matches) > 0, evaluate_once(ends, build_spans)).otherwise(
            array()
        )

    return evaluate_once(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def _drop_covered_spans(spans: Column) -> Column:
    """Drop entropy spans covered by an earlier span and strip ``rank``. Input must be sorted."""

    def filter_spans(max_ends: Column) -> Column:
        return F.filter(
            spans, lambda span, i: (span.kind != ENTROPY) | (span.end > max_ends[i])
        )

    def drop_rank(span: Column) -> Column:
        return struct(*(span[name].alias(name) for name in ("kind", "start", "end")))

    filtered = when(
        size(spans) > 1, evaluate_once(_running_max_end(spans), filter_spans)
    ).otherwise(spans)
    return transform(filtered, drop_rank)


def _running_max_end(spans: Column) -> Column:
    """Return the running maximum of the span end offsets, with a leading 0."""
    return _prefix_scan(spans["end"], greatest)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return 0, then the running sum or maximum of a non-empty array of non-negative integers.

    Appending copies the array, so the n values are processed in blocks of sqrt(n). The cost would
    otherwise be O(n^2) for a text with many secrets.
    """

    def scan(items: Column, initial: Column) -> Column:
        def accumulate(acc: Column, item: Column) -> Column:
            return concat(acc, array(combine(element_at(acc, -1), item)))

        return aggregate(items, array(initial), accumulate)

    def split_into_blocks(items: Column) -> Column:
        block_size = ceil(sqrt(size(items))).cast("int")
        starts = sequence(lit(1), size(items), block_size)
        return transform(starts, lambda start: F.slice(items, start, block_size))

    def append_block(acc: Column, block: Column) -> Column:
        return concat(acc, F.slice(scan(block, element_at(acc, -1)), 2, size(block)))

    return aggregate(
        evaluate_once(values, split_into_blocks), array(lit(0)), append_block
    )
