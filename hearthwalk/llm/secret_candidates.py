"""Row-level Spark SQL expressions for locating candidate credentials in text.

Each candidate type has its own pattern, so matches can be nested: a password inside a URL that is
itself an assigned value, or a key in a query string. The patterns favor recall, and a random forest
filters out false positives. Spans use byte offsets because binary values support random access,
whereas a string would have to be scanned from the start for every span.

The generated SQL expects the variables ``text`` and ``bytes`` to be bound; see ``bind_text``.
"""

from __future__ import annotations

from hearthwalk.llm.secret_features import (
    ASSIGNMENT_SYNTAX,
    CHARS_AFTER,
    CHARS_BEFORE,
    PASSWORD_SYNTAX,
    QUALIFIER_SUFFIX,
    SECRET_NAME,
    STRING_PREFIX,
    sql_literal,
)

_MAX_CHAR_BYTES = 4

# Private key lines may be separated by whitespace, escaped newlines or string concatenation.
_KEY_LINE_SEPARATOR = r"""(?:[\s"',>#]|\\[nr]?|\+(?=[\s"']))*+"""
_HEADER = (
    r"(?:Proc-Type|DEK-Info): ?[\w,-]++|(?:Version|Comment|Charset|Hash): [^\r\n\\]*+"
)
_KEY_LINE = r"(?![A-Z]?[a-z]++(?![\w+/=]))[A-Za-z0-9+/=]{20,}+"
_KEY_END = rf"(?:{_KEY_LINE_SEPARATOR}[A-Za-z0-9+/=]++)*+{_KEY_LINE_SEPARATOR}-----END [A-Z0-9 ]++-----"
_PADDED_LAST_LINE = rf"{_KEY_LINE_SEPARATOR}[A-Za-z0-9+/]++==?"
_PRIVATE_KEY = (
    r"(-----BEGIN [A-Z0-9 ]{0,20}PRIVATE KEY(?: BLOCK)?-----"
    rf"(?:{_KEY_LINE_SEPARATOR}(?:{_HEADER}))*+(?:{_KEY_LINE_SEPARATOR}{_KEY_LINE})++(?:{_KEY_END}|{_PADDED_LAST_LINE})?)"
)

# An unquoted value ends at whitespace, a quote, the end of a sentence or the next setting.
_VALUE_BOUNDARY = r"""(?![^\s"'`<>])"""
_NEXT_SETTING = r"[\w.-]++(?: \w++)?[=:]"
_UNQUOTED_VALUE = (
    r"""(?:[^\s"'`<>.,;&\\\]]++|\\(?![nr"'])|\](?!\]>)"""
    rf"|\.(?!{_VALUE_BOUNDARY})|[,;](?!{_VALUE_BOUNDARY}|{_NEXT_SETTING})|&(?!(?:amp;)?{_NEXT_SETTING}))++"
)
_QUOTED_VALUE = "|".join(
    rf"(?<=[^\\]{quote})(?:[^{quote}\\\n]++|\\.)++(?={quote})" for quote in "\"'`"
)
_QUOTE = r"""(?:\\?["'`])?+"""
_VALUE = rf"[ \t]*+{_QUOTE}({_QUOTED_VALUE}|{_UNQUOTED_VALUE})"
# A name and its value are separated by a newline, an operator, a call parenthesis or whitespace.
_OPERATOR = r""":\r?\n(?=[ \t]++\S++(?<!:))|[ \t]*+[=:>]++|\((?=["'])|[ \t]"""
_DIRECT_ASSIGNMENT = (
    rf"{_QUOTE}(?:[ \t]++(?:is|was|value)\b)?+(?:{_OPERATOR})(?: ?Basic )?+"
)
_SECRET_ASSIGNMENT = rf"{SECRET_NAME}{QUALIFIER_SUFFIX}(?:{ASSIGNMENT_SYNTAX}|{_DIRECT_ASSIGNMENT})(?:[ \t]*+{STRING_PREFIX})?"
# With consecutive keywords, as in "the secret key is", the value belongs to the last one.
_NO_FOLLOWING_SECRET_NAME = rf"(?![ \t]*+[\w.-]*?{SECRET_NAME}(?:[ \t=:(]|</key>))"

# Characters used in hexadecimal, standard Base64 and URL-safe Base64 keys.
_TOKEN_CHAR = r"[\w+/-]"
_NO_PLAIN_WORD = rf"(?![A-Z]?[a-z]++(?!{_TOKEN_CHAR}))"
_SIGNED_PARTS = r"(?:\.[\w-]{16,}+){0,2}"
_PADDING = r"""(?:==?(?![\w"']))?"""

# Each pattern captures the candidate in group 1, which ends where the match ends. Only values with
# no identifying context need a minimum length; otherwise every word would be a candidate.
PATTERNS = {
    "private key": _PRIVATE_KEY,
    "password in a URL": r"""://[^\s/:"'<>]*+:([^\s/"'<>]+)(?=@)""",
    "parameter": rf"[?&;][\w.-]++=({_UNQUOTED_VALUE})",
    "assigned value": rf"[=:](?![=:]|//)>?+{_VALUE}",
    "named value": rf"(?:{_SECRET_ASSIGNMENT}{_NO_FOLLOWING_SECRET_NAME}|{PASSWORD_SYNTAX}){_VALUE}",
    "long run": rf"(?<!{_TOKEN_CHAR})(?={_TOKEN_CHAR}{{16}}){_NO_PLAIN_WORD}({_TOKEN_CHAR}++{_SIGNED_PARTS}{_PADDING})",
}


def let(name: str, value: str, body: str) -> str:
    """Build SQL that evaluates ``value`` once and binds it to ``name`` within ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def bind_text(column: str, body: str) -> str:
    """Build SQL that binds ``column``, as valid UTF-8, to ``text`` and ``bytes`` in ``body``."""
    valid_text = f"coalesce(make_valid_utf8({column}), '')"
    return let("text", valid_text, let("bytes", "binary(text)", body))


def candidate_spans() -> str:
    """Build SQL for the distinct candidate spans, sorted by (start, end). Spans may overlap."""
    sorted_spans = (
        f"sort_array(concat({', '.join(map(_match_spans, PATTERNS.values()))}))"
    )
    return let(
        "spans",
        sorted_spans,
        "filter(spans, (span, i) -> i = 0 OR span != spans[i - 1])",
    )


def surroundings(span: str) -> tuple[str, str, str]:
    """Build SQL expressions for the text of ``span`` and the context before and after it."""
    context_start = f"greatest({span}.start - {_MAX_CHAR_BYTES * CHARS_BEFORE}, 0)"
    context_end = f"{span}.end + {_MAX_CHAR_BYTES * CHARS_AFTER}"
    return (
        _byte_substring(f"{span}.start", f"{span}.end"),
        f"substr({_byte_substring(context_start, f'{span}.start')}, -{CHARS_BEFORE})",
        f"substr({_byte_substring(f'{span}.end', context_end)}, 1, {CHARS_AFTER})",
    )


def merged(spans: str) -> str:
    """Build SQL that merges overlapping intervals in the sorted (start, end, score) ``spans``.

    Each merged span takes the maximum score of the spans it covers.
    """
    running_max_end = _prefix_scan("sorted.end", "greatest({}, {})")
    indices = "transform(sorted, (span, i) -> i)"
    group_starts = f"filter({indices}, i -> i = 0 OR sorted[i].start >= reach[i - 1])"
    merged_span = """named_struct('start', sorted[opener].start, 'end', reach[next - 1], 'score',
        array_max(transform(sequence(opener, next - 1), i -> sorted[i].score)))"""
    group_expr = let("next", "coalesce(get(openers, n + 1), size(sorted))", merged_span)
    merged_spans = let(
        "openers", group_starts, f"transform(openers, (opener, n) -> {group_expr})"
    )
    return let("sorted", spans, let("reach", running_max_end, merged_spans))


def char_start_offsets(spans: str) -> str:
    """Build SQL for each span's start offset in characters. ``spans`` names a sorted array."""
    since_previous = _byte_substring(
        f"coalesce(get({spans}, i - 1).start, 0)", "span.start"
    )
    return _prefix_scan(
        f"transform({spans}, (span, i) -> length({since_previous}))", "{} + {}"
    )


def replaced(spans: str, marker: str) -> str:
    """Build SQL that replaces each span with ``marker``. ``spans`` names a sorted, disjoint array."""
    start = f"coalesce(get({spans}, i - 1).end, 0)"
    end = f"get({spans}, i).start"
    gap_text = _byte_substring(start, f"coalesce({end}, length(bytes))")
    return f"array_join(transform(sequence(0, size({spans})), i -> {gap_text}), {sql_literal(marker)})"


def _match_spans(pattern: str) -> str:
    """Build SQL for the byte spans of group 1, using a cumulative sum of gap and match lengths."""
    pattern = sql_literal(pattern)
    segment_lengths = (
        "transform(matches, (match, i) -> octet_length(gaps[i]) + octet_length(match))"
    )
    end_offsets = _prefix_scan(
        let("gaps", f"split(text, {pattern}, -1)", segment_lengths), "{} + {}"
    )
    spans = f"""zip_with({end_offsets}, regexp_extract_all(text, {pattern}, 1),
        (stop, value) -> named_struct('start', stop - octet_length(value), 'end', stop))"""
    matches = f"regexp_extract_all(text, {pattern}, 0)"
    return let("matches", matches, f"if(size(matches) = 0, array(), {spans})")


def _prefix_scan(values: str, combine_template: str) -> str:
    """Build SQL for an inclusive prefix scan in O(n log n) time (Hillis and Steele, 1986).

    A sequential scan would take O(n^2) time because each append copies the array.
    """
    combined = combine_template.format("own", "totals[i - shiftleft(1, level)]")
    scan_step = (
        f"transform(totals, (own, i) -> if(i < shiftleft(1, level), own, {combined}))"
    )
    levels = "sequence(0, int(log2(size(terms) + 1)))"
    return let(
        "terms", values, f"aggregate({levels}, terms, (totals, level) -> {scan_step})"
    )


def _byte_substring(start: str, end: str) -> str:
    return f"string(substr(bytes, {start} + 1, {end} - {start}))"
