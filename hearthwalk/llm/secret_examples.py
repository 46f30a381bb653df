"""Synthetic labelled findings for bootstrapping the secret classifier without real labels.

All values are randomly generated from templates, so none is a real credential. Once real labelled
findings are available, train on those, either alone or combined with these examples.
"""

from __future__ import annotations

import json
from functools import cache
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, lit, posexplode

from hearthwalk.llm.secret_features import DICTIONARY, PROVIDER_PREFIXES
from hearthwalk.llm.secret_scan import SecretForest, train_secret_forest

EXAMPLES_PER_CASE = 120


class _ValueTemplate(NamedTuple):
    """A prefix from ``openings`` followed by ``fewest`` to ``most`` items from ``pieces``."""

    pieces: list[str]
    fewest: int
    most: int
    openings: list[str] = [""]


_HEX = list(digits + "abcdef")
_ALPHANUMERIC = list(ascii_letters + digits)
_WORDS = list(DICTIONARY)
_TITLE_CASE_WORDS = [word.title() for word in _WORDS]
_ONSETS = "b ch d f g h k l m n nd p qu r s sch st t th tz v w".split()
_SYLLABLES = [
    onset + rest for onset in _ONSETS for rest in "a e i o u au ei er en ing".split()
]
_PRIVATE_KEY_HEADERS = [
    f"-----BEGIN {key_type}-----\n{headers}"
    for key_type in ("PRIVATE KEY", "PGP PRIVATE KEY BLOCK")
    for headers in ("", "Version: 2\nComment: made up\n\n")
]

_PROVIDER_CREDENTIALS = [
    _ValueTemplate(list(ascii_uppercase + "234567"), 16, 16, ["AKIA", "ASIA"]),
    _ValueTemplate(list(ascii_uppercase + 2 * digits), 16, 16, ["AKIA", "ASIA"]),
    _ValueTemplate(_ALPHANUMERIC, 20, 60, PROVIDER_PREFIXES),
    _ValueTemplate([*_ALPHANUMERIC, "-", "_"], 30, 400, PROVIDER_PREFIXES),
    _ValueTemplate([*_ALPHANUMERIC, *"+/\n"], 64, 400, _PRIVATE_KEY_HEADERS),
]
_HEXADECIMAL = [
    _ValueTemplate(_HEX, 12, 64),
    _ValueTemplate([digit.upper() for digit in _HEX], 12, 64),
    _ValueTemplate([*_HEX, "-", "-"], 36, 36),
]
_RANDOM_TOKENS = [
    _ValueTemplate(_ALPHANUMERIC, 16, 64),
    _ValueTemplate(list(ascii_letters), 16, 40),
    _ValueTemplate([*_ALPHANUMERIC, "+", "/"], 20, 88),
]
_PASSWORDS = [
    _ValueTemplate([*_ALPHANUMERIC, *"!#$%&*@"], 8, 24),
    _ValueTemplate([*_ALPHANUMERIC, *"!#$%&()*+,-.:;=?@^_~"], 8, 20),
    _ValueTemplate(_ALPHANUMERIC, 8, 15),
    _ValueTemplate(list(ascii_letters), 10, 15),
    _ValueTemplate(list(ascii_lowercase + 2 * digits), 8, 32),
    _ValueTemplate(
        list(digits + "!#"), 2, 5, [(syllable * 2).title() for syllable in _SYLLABLES]
    ),
]
_SHORT_PASSWORDS = [
    _ValueTemplate(
        _ALPHANUMERIC,
        1,
        4,
        [f"{a}{n}{b}" for a in "xQmT" for n in digits for b in "kZ7"],
    ),
    _ValueTemplate(list(ascii_letters + 3 * digits + "!#$%"), 5, 7),
    _ValueTemplate(
        list(digits),
        1,
        4,
        [*_WORDS, *_TITLE_CASE_WORDS, *(s + "ter" for s in _SYLLABLES)],
    ),
]
_ONE_CLASS_PASSWORDS = [
    _ValueTemplate(list(digits), 4, 14),
    _ValueTemplate(list(ascii_lowercase), 9, 20),
]
_NUMBERS = [
    _ValueTemplate(list(digits), 1, 5),
    _ValueTemplate([*digits, *".,:/%"], 2, 7, ["1", "v2", "$3"]),
]
_PLACEHOLDERS = [
    _ValueTemplate(_TITLE_CASE_WORDS, 2, 6, _WORDS),
    _ValueTemplate(
        [f"_{word}" for word in _WORDS], 1, 5, [*_WORDS, "hf", "npm", "self.", "$"]
    ),
    _ValueTemplate(
        [f"_{word.upper()}" for word in _WORDS],
        1,
        4,
        ["YOUR", "INSERT", "$DB", "[", "{{API"],
    ),
    _ValueTemplate(_WORDS, 1, 3, ["", "["]),
    _ValueTemplate(
        ["xxxx", "XXXX", "****", "0000"], 2, 10, ["", "", "", "AKIA", "ghp_", "sk-"]
    ),
]
_REFERENCES = [
    _ValueTemplate(
        [*_WORDS, *_ALPHANUMERIC, *4 * "/.:@?=&"], 6, 40, ["https://", "mysql://root:"]
    ),
    _ValueTemplate(
        [f"{word.upper()}}}" for word in _WORDS],
        1,
        1,
        ["${", "${DB_", "{", "{{ .", "$("],
    ),
    _ValueTemplate(
        [f"{word})" for word in _WORDS],
        0,
        1,
        ["getpass(", "os.getenv(", "row.read(", "args["],
    ),
    _ValueTemplate(
        [*digits, *"])}:-."], 2, 5, ["self[", "pw[", "rest.pop(", "{row[", "{"]
    ),
]
_PROSE = [
    _ValueTemplate(_SYLLABLES, 2, 10),
    _ValueTemplate(
        [*_SYLLABLES, *"aeiy"],
        0,
        3,
        [*_SYLLABLES, *map(str.title, _SYLLABLES), "a", "I"],
    ),
    _ValueTemplate(
        [*_SYLLABLES, *(f" {word}" for word in _WORDS)], 2, 9, _TITLE_CASE_WORDS
    ),
    _ValueTemplate([*_SYLLABLES, *["-"] * 30], 5, 12, _TITLE_CASE_WORDS),
    _ValueTemplate([syllable.upper() for syllable in _SYLLABLES], 1, 12),
]
_OTHER = [
    _ValueTemplate([f"/{word}" for word in [*_WORDS, "2024", "v1", "v2"]], 3, 8),
    _ValueTemplate([*digits, "-", "."], 6, 24),
]
_SYMBOLS = [
    _ValueTemplate(list("*-_{}[]()|?+#"), 1, 3),
    _ValueTemplate(["*"], 3, 7),
    _ValueTemplate(["x"], 3, 7),
]

# Context templates, where "|" marks the position of the value.
_URL_CONTEXTS = ["postgres://app:|@db/main", 'cache_url: "redis://:|@10.0.0.7:6379"']
_PASSWORD_CONTEXTS = [
    'password = "|" and more',
    "log in with passwd=| today",
    "the password is | for now",
    "['pwd' => '|', 'id' => 4]",
    "run --db-pass | --verbose",
    "<secret>|</secret>",
]
_SECRET_CONTEXTS = [
    *_PASSWORD_CONTEXTS,
    *_URL_CONTEXTS,
    "export API_TOKEN=|\n",
    '{"clientSecret": "|", "id": 7}',
    "Authorization: Bearer |\n",
    "access_key: '|'\nversion: 2",
    "https://example.invalid/?id=7&apikey=|&page=2",
    "login admin password |\n",
]
_KEY_ASSIGNMENT_CONTEXTS = [
    "max_tokens=|, top=4",
    "sort_key: |\n",
    "<key>|</key>",
    "the key is | here",
]
_PROSE_KEYWORD_CONTEXTS = [
    "press the key | twice",
    "they pass | people",
    "one token | and",
    "no auth | yet",
]
_BENIGN_CONTEXTS = [
    "fixed in commit | last week",
    "sha256: |\n",
    '{"request_id": "|", "auth": true}',
    "checksum=| size=4",
    'ETag: "|"',
    "key fingerprint |",
]
_NEUTRAL_CONTEXTS = [
    "as we saw | and so on",
    "|",
    "first line\n|\n",
    "a key point: see | too",
    "(|) sample",
]
_ASSIGNMENT_CONTEXTS = [
    'name = "|"',
    "Note: | follows",
    "?page=|",
    "token expired, status: |",
    "user=|&password=",
]

_SECRET_PATHS = [".env", "deploy/prod.yaml", "config/settings.py"]
_BENIGN_PATHS = ["docs/guide.md", "tests/fixtures/data.json", "package.lock"]
_NEUTRAL_PATHS = ["", "web", "forum/2024/thread", "src/main.py"]
_ALL_PATHS = _SECRET_PATHS + _BENIGN_PATHS + _NEUTRAL_PATHS

# Each case is (is_secret, value templates, contexts, paths).
_CASES = [
    (True, _PROVIDER_CREDENTIALS, _NEUTRAL_CONTEXTS, _ALL_PATHS),
    (
        True,
        _PROVIDER_CREDENTIALS,
        _SECRET_CONTEXTS + _BENIGN_CONTEXTS + _ASSIGNMENT_CONTEXTS,
        _ALL_PATHS,
    ),
    (
        True,
        3 * (_HEXADECIMAL + _RANDOM_TOKENS + _PASSWORDS),
        _SECRET_CONTEXTS,
        _ALL_PATHS,
    ),
    (
        True,
        2 * (_SHORT_PASSWORDS + _ONE_CLASS_PASSWORDS),
        _PASSWORD_CONTEXTS,
        _ALL_PATHS,
    ),
    (
        True,
        _SHORT_PASSWORDS + _ONE_CLASS_PASSWORDS + _PROSE[:1],
        _URL_CONTEXTS,
        _ALL_PATHS,
    ),
    (True, _RANDOM_TOKENS, _NEUTRAL_CONTEXTS + _ASSIGNMENT_CONTEXTS, _SECRET_PATHS),
    (
        False,
        _RANDOM_TOKENS + _PASSWORDS,
        _NEUTRAL_CONTEXTS + _ASSIGNMENT_CONTEXTS,
        _BENIGN_PATHS + _NEUTRAL_PATHS,
    ),
    (False, _HEXADECIMAL + _RANDOM_TOKENS, _BENIGN_CONTEXTS, _ALL_PATHS),
    (
        False,
        _HEXADECIMAL + _OTHER + _PLACEHOLDERS + _PROSE,
        _NEUTRAL_CONTEXTS + _ASSIGNMENT_CONTEXTS,
        _ALL_PATHS,
    ),
    (
        False,
        _SHORT_PASSWORDS + _NUMBERS + _REFERENCES,
        _ASSIGNMENT_CONTEXTS + _BENIGN_CONTEXTS,
        _ALL_PATHS,
    ),
    (
        False,
        2 * _PLACEHOLDERS + _REFERENCES + _SYMBOLS + _OTHER[:1],
        _SECRET_CONTEXTS,
        _ALL_PATHS,
    ),
    (
        False,
        2 * _PROSE,
        _PASSWORD_CONTEXTS
        + _KEY_ASSIGNMENT_CONTEXTS
        + _PROSE_KEYWORD_CONTEXTS
        + ["a password | is"],
        _ALL_PATHS,
    ),
    (False, 2 * _NUMBERS + _SHORT_PASSWORDS, _PROSE_KEYWORD_CONTEXTS, _ALL_PATHS),
    (False, _NUMBERS, _KEY_ASSIGNMENT_CONTEXTS, _ALL_PATHS),
]

_CASE_TYPE = """array<struct<
    is_secret: boolean, surroundings: array<string>, paths: array<string>,
    pieces: array<string>, fewest: int, most: int, openings: array<string>>>"""


def generate_synthetic_findings(spark: SparkSession, seed: int = 0) -> DataFrame:
    """Generate synthetic (value, before, after, path, is_secret) rows, determined by ``seed``."""
    cases = [
        {
            "is_secret": is_secret,
            "surroundings": contexts,
            "paths": paths,
            **template._asdict(),
        }
        for is_secret, templates, contexts, paths in _CASES
        for template in templates
    ]

    def sample_index(salt: str, num_options: str) -> str:
        return f"int(pmod(xxhash64({seed}, number, id, {salt}), {num_options}))"

    def sample_element(options: str, salt: str) -> str:
        return f"{options}[{sample_index(salt, f'size({options})')}]"

    positions = f"sequence(1, fewest + {sample_index('-1', 'most - fewest + 1')})"
    body = f"array_join(transform({positions}, place -> {sample_element('pieces', 'place')}), '')"
    exploded_cases = posexplode(from_json(lit(json.dumps(cases)), _CASE_TYPE))
    return (
        spark.range(EXAMPLES_PER_CASE, numPartitions=1)
        .select("id", exploded_cases.alias("number", "described"))
        .select("id", "number", "described.*")
        .selectExpr(
            f"{sample_element('openings', '-2')} || {body} AS value",
            f"substring_index({sample_element('surroundings', '-3')}, '|', 1) AS before",
            f"substring_index({sample_element('surroundings', '-3')}, '|', -1) AS after",
            f"{sample_element('paths', '-4')} AS path",
            "is_secret",
        )
    )


@cache
def starter_forest(spark: SparkSession) -> SecretForest:
    """Train a random forest on ``generate_synthetic_findings``, cached per Spark session."""
    return train_secret_forest(generate_synthetic_findings(spark))
