"""Spark SQL feature expressions for the random forest that classifies candidate credentials."""

from __future__ import annotations

from collections.abc import Sequence

# Prefixes of well-known service tokens, JWTs and private keys.
PROVIDER_PREFIXES = (
    "AKIA ASIA AIza ghp_ gho_ ghs_ github_pat_ glpat- hf_ npm_ pypi- sk- sk_live_ rk_live_ xoxb-"
    " xoxp- eyJ -----BEGIN"
).split()

# Keywords that indicate a password, any credential, or a likely false positive.
PASSWORD_KEYWORDS = [
    *"pass passphrase passwd password pw pwd requirepass secret storepass".split(),
    *("contraseña", "kennwort", "mot de passe", "passwort", "wachtwoord"),
]
SECRET_KEYWORDS = [
    *PASSWORD_KEYWORDS,
    *"apikey auth authorization bearer credential key token".split(),
]
BENIGN_KEYWORDS = (
    "checksum commit digest dummy etag example fingerprint hash id integrity md5 placeholder public"
    " revision sample sha sha1 sha256 uuid version"
).split()

# Path keywords associated with real credentials and with false positives, respectively.
SECRET_PATH_KEYWORDS = "config credential deploy env pem prod secret setting".split()
BENIGN_PATH_KEYWORDS = "doc example fixture lock md mock sample test vendor".split()

# Words that are common in prose, identifiers and placeholders but rare in random strings.
DICTIONARY = (
    "access account action address admin and api application auth base bean buffer build cache"
    " change class client code com config connection content context control count create current"
    " data date default delete dummy element enter env environ error event example exception"
    " factory false field file find for format from function get group handler header here home"
    " host http image index info input insert instance inter ion item java key lib line list load"
    " local log main manager map max message method model module name net new node none not null"
    " number object option org out package page password path place placeholder private process"
    " property provider public query read redacted replace request required resource response"
    " result sample secret self server service session set setting size source src start state"
    " status store stream string system table test text the this time token true type undefined"
    " update user usr util value var version view with word work write your"
).split()

# Size of the context window on each side of a candidate, in characters.
CHARS_BEFORE, CHARS_AFTER = 48, 24

_SUFFIX_MATCH_LENGTH = 5
# Natural-language words, single-case or capitalised, separated by whitespace and punctuation.
_PLAIN_WORDS = (
    r"^[(\[]?(?:(?:\p{Lu}?\p{Ll}++|\p{Lu}++|\p{Lo}++)(?:[-\s.,;:!?'’/)\]]++|$))++$"
)
# A URL, template, variable, function call or path that only references a value stored elsewhere.
_REFERENCE_PATTERN = (
    r"://|^[$%]?\{|^\$\(|^[$%][A-Z_]{4,}+%?$|^[a-z_.]{2,}+[(\[]|^[~.]{0,2}/[\w.-]++/"
)


def sql_literal(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _alternation_pattern(words: Sequence[str]) -> str:
    """Build a case-insensitive regex that matches any of ``words``, preferring the longest."""
    longest_first = sorted(words, key=len, reverse=True)
    return "(?i:" + "|".join(rf"\Q{word}\E" for word in longest_first) + ")"


def _keyword_pattern(words: Sequence[str]) -> str:
    """Build a regex that matches any of ``words`` or its plural, alone or within an identifier.

    Long keywords are unambiguous enough to match without a leading boundary, as in PGPASSWORD. A
    lookahead on the first letter skips the remaining checks at most positions.
    """
    initials = "".join(sorted({word[0] + word[0].upper() for word in words}))
    word_start = r"(?:(?<![A-Za-z])|(?<=[a-z])(?=[A-Z]))"
    long_keywords = _alternation_pattern(
        [word for word in words if len(word) >= _SUFFIX_MATCH_LENGTH]
    )
    return rf"(?=[{initials}])(?:{word_start}{_alternation_pattern(words)}|{long_keywords})[sS]?(?![a-z])"


SECRET_NAME = _keyword_pattern(SECRET_KEYWORDS)
# Suffixes that preserve a name's meaning, as in DB_PASSWORD_PROD but not PASSWORD_FILE.
_QUALIFIERS = (
    "b64 base dev hex live new old prod production staging string value".split()
)
# A standalone "key" followed by a number is just a map key.
QUALIFIER_SUFFIX = rf"(?:(?<!\b(?i:key))[_.-]?(?:\d++|{_alternation_pattern(_QUALIFIERS)}(?![a-z]))){{0,2}}"

# Syntaxes that link a name to its value, other than a simple operator.
_ASSIGNMENT_SYNTAXES = {
    "declared type": r"(?:\[\d*+\]|(?:: ?| )&?(?i:bytes|(?:secret)?str(?:ing)?)\??)[ \t]*+=",
    "left arrow": r"[ \t]*+<-",
    "name and value as members": r"""["']?,?\s++["']?value["']? ?[:=]""",
    "name and value as elements": r"</\w++>\s*+<(?:string|value)>",
    "last argument": r"""["'], ?(?=["'](?:$|[^"'\n]*+["'] ?\)))""",
    "character data": r"><!\[CDATA\[",
    "block of text": r": [|>][-+]?\r?\n",
    "bold label": r":\*\*(?= )|\*\*:",
    "next cell": r"[ \t]++\|(?= )",
    "purpose": r" for(?: [\w.@-]++){1,3}?(?: is\b:?| was\b|:)",
}
ASSIGNMENT_SYNTAX = f"(?:{'|'.join(_ASSIGNMENT_SYNTAXES.values())})"
STRING_PREFIX = r"""[bru](?=["'])"""

# SQL clauses and CLI options that take a password without a password keyword.
_COMMAND_PASSWORD_PATTERNS = [
    r" (?i:identified by) ",
    r""" (?:-u|--user) ["']?[\w.@-]++:""",
    r" login(?: -[^\n]{0,34}?)? -p ",
    r"mysql[^\n]{0,40}? -p(?! )",
    r"redis-cli[^\n]{0,34}? -a ",
    r"sshpass -p ?",
]
PASSWORD_SYNTAX = f"(?=[ mrs])(?:{'|'.join(_COMMAND_PASSWORD_PATTERNS)})"


def feature_expressions(dictionary: Sequence[str] = DICTIONARY) -> dict[str, str]:
    """Each feature as SQL over ``found``, a struct of non-null (value, before, after, path)."""
    length = "greatest(length(found.value), 1)"
    context = "concat(found.before, ' ', found.after)"

    def match_coverage(pattern: str) -> str:
        return f"1 - length(regexp_replace(found.value, {sql_literal(pattern)}, '')) / {length}"

    def match_rate(pattern: str) -> str:
        return f"regexp_count(found.value, {sql_literal(pattern)}) / {length}"

    def has_match(text: str, pattern: str) -> str:
        return f"int(regexp_like({text}, {sql_literal(pattern)}))"

    value_prefix = rf"""(?:(?:value=|Basic |{STRING_PREFIX})["']?)?$"""
    separator = rf"""{QUALIFIER_SUFFIX}(?:{ASSIGNMENT_SYNTAX}|\s+(?:is|was))?[\s"'`\\\]=:>(]*{value_prefix}"""
    or_assignment = rf"|{SECRET_NAME}{QUALIFIER_SUFFIX}{ASSIGNMENT_SYNTAX}\s*$"
    or_command = rf"""|{PASSWORD_SYNTAX}["']?$"""
    operator = r"""(?:[=:>"']|\s(?:is|was)\s|--[\w-]+\s)[\s"'`\\]*$"""
    in_url = (
        has_match("found.before", r"://[^\s/:]*:$")
        + " * "
        + has_match("found.after", "^@")
    )
    has_secret_name = has_match("found.before", SECRET_NAME + separator + or_command)
    return {
        "length": length,
        "class_changes": match_rate(r"[a-z]+|[A-Z]+|[0-9]+|[^a-zA-Z0-9]+"),
        "case_changes": match_rate("[a-z][A-Z]|[A-Z]{2}[a-z]"),
        "vowel_changes": match_rate("(?i)[aeiouy][b-df-hj-np-tv-xz]"),
        "unpronounceable": match_coverage(
            "(?i)[b-df-hj-np-tv-xz]{4,}|[jqxz](?![aeiouy])"
        ),
        "blanked_out": has_match("found.value", r"(?:(.)\1{3}){2}$|^(.)\2++$"),
        "digits": match_coverage("[0-9]"),
        "letters": match_coverage(r"\p{L}"),
        "plain_words": has_match("found.value", _PLAIN_WORDS),
        "points_elsewhere": has_match("found.value", _REFERENCE_PATTERN),
        "dictionary_coverage": match_coverage(_alternation_pattern(dictionary)),
        "issuer_prefix": has_match(
            "found.value", f"^(?:{'|'.join(PROVIDER_PREFIXES)})[^_]{{12}}"
        ),
        "secret_path": has_match("found.path", _keyword_pattern(SECRET_PATH_KEYWORDS)),
        "harmless_path": has_match(
            "found.path", _keyword_pattern(BENIGN_PATH_KEYWORDS)
        ),
        "named_secret": f"greatest({has_secret_name}, {in_url})",
        "named_password": has_match(
            "found.before", _keyword_pattern(PASSWORD_KEYWORDS) + separator + or_command
        ),
        "named_harmless": has_match(
            "found.before", _keyword_pattern(BENIGN_KEYWORDS) + separator
        ),
        "in_url": in_url,
        "assigned": has_match("found.before", operator + or_assignment + or_command),
        "secret_nearby": has_match(context, SECRET_NAME),
        "harmless_nearby": has_match(context, _keyword_pattern(BENIGN_KEYWORDS)),
    }
