"""Tests for random forest secret detection and redaction. All credentials here are fake."""

import random
import re
from string import ascii_letters, ascii_uppercase, digits, hexdigits

import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql.functions import expr, struct

from hearthwalk.llm import queries, secret_examples
from hearthwalk.llm.secret_examples import generate_synthetic_findings, starter_forest
from hearthwalk.llm.secret_features import CHARS_AFTER, CHARS_BEFORE
from hearthwalk.llm.secret_scan import (
    SecretForest,
    find_secrets,
    build_feature_array,
    redact_secrets,
    score_candidates,
    train_secret_forest,
)
from tests.comparison import assert_rows, executed_plan
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, document, prose, sample_rows, table

FINDINGS_SCHEMA = (
    "value string, before string, after string, path string, is_secret boolean"
)
HEX = "9f3c1a7be04d58e2c6b1f07a93d4e85c2ab6701f"
RANDOM = "q8Zr2LmX0vTb7KcY4nWd9HsE"
KEY_MARKER_TEMPLATE = "-----{0} PRIVATE KEY-----"
SECRETS = [
    ('😀 é token = "{}" ends', HEX),
    ('TOKEN = "{}"!!', HEX.upper()),
    ("so password={} it", HEX[:18]),
    ("db_password: '{}'", "T7k#q9Lz!2"),
    ("{} leads", "AKIA" + "QZ7XW2MDK4VJ6RTB"),
    ("no digits in {}", "AKIA" + "QZHXWCMDKEVJPRTB"),
    ("use ({})", "ghp_" + RANDOM + "u5Jf1Ga3Pi6o"),
    ("mysql://root:{}@db.invalid/x", "v8Kq2mZ7xw"),
    (
        "key:\n{}\ndone",
        f"{KEY_MARKER_TEMPLATE.format('BEGIN')}\n{RANDOM * 3}\n{KEY_MARKER_TEMPLATE.format('END')}",
    ),
    (prose(1, 30_000) + " apiKey={}", RANDOM),
]
HARD_NEGATIVES = [
    f"reverted in commit {HEX} today",
    f'"sha256": "{HEX}"',
    "request 123e4567-e89b-12d3-a456-426614174000 failed",
    'password = "YOUR_PASSWORD_HERE"',
    "token = os.environ.get(name)",
    "api_key: xxxxxxxxxxxxxxxxxxxx",
    "see /usr/local/lib/python3/site-packages and AbstractSingletonProxyFactoryBean",
    "DONAUDAMPFSCHIFFFAHRTSGESELLSCHAFT Internationalisierungsstrategie 4000123412341234",
    'token = "[SECRET]"',
    "Your password is required. The key is under the mat; pass 12 houses, press key F12.",
    "Password: Forgot your password? Click the password reset link. The secret is patience.",
    "DB=postgres://app:${DB_PASSWORD}@db/main or mysql://user:password@localhost:3306/test",
    'max_tokens=4096, sort_key: name, password: ****, "password": "Enter a new password"',
    "token = self[0]; pw = pw[:-1]; gcc -pedantic; mysql -p shop2; the password is lengthy",
    "token_url: https://login.example.invalid/oauth2/v1/token?version=2&lang=en",
    'fields = ("user", "password", "email"); {"type": "password", "id2": 7}; password: str = None',
    "PASSWORD_FILE=/run/secrets/db1 PASSWORD_MIN_LENGTH=12 key1=value1 token2 = tokens[2]",
    "| password | string | required |\n**Password:** required\nThe password for us is optional.",
    "- name: DB_PASSWORD\n  value: ${DB_PASSWORD}\n<key>password</key><string>required</string>",
    "Das Passwort vergessen? Le mot de passe est obligatoire. You can login with ssh -p 2222 now.",
    f"A file starts with {KEY_MARKER_TEMPLATE.format('BEGIN')}\n\nNothing else is needed\nhere, we hope.",
]
# (template, secret length) pairs for formats absent from the forest's training data.
UNSEEN_TEMPLATES = [
    ("DATABASE_URL=postgres://app:{}@host/db", 12),
    ('url: "mysql://root:{}@host"', 12),
    ("GET /v1/list?user=bob&api_key={}", 24),
    ('href="https://h.invalid/a?password={}&amp;token=&next=1"', 12),
    ("password =  {}", 12),
    (":password => '{}',", 12),
    ("Her old password was {}. Not any more.", 12),
    ("mysql -u root --password {} shop", 12),
    ("<user>bob</user><password>{}</password>", 12),
    ("Server=db;User Id=sa;Password={};Initial Catalog=shop", 12),
    ("PGPASSWORD={} psql", 12),
    ("the secret key is {}, so guard it", 20),
    (r'body = "{{\"password\": \"{}\"}}"', 12),
    ('options = "--retries=3 --auth-token={}"', 20),
    ("Authorization: Basic {}", 28),
    ("curl -u admin:{} https://h.invalid", 12),
    ("mysqldump -u root -p{} shop", 12),
    ("CREATE USER bob IDENTIFIED BY '{}';", 12),
    ('login.setPassword("{}");', 12),
    ('<add key="password" value="{}" />', 12),
    ("auth:\n  oauth2:\n    password:\n      {}\n", 12),
    ('password: str = "{}"', 12),
    ('const apiKey: string = "{}";', 20),
    ('var password string = "{}"', 12),
    ('char password[] = "{}";', 12),
    ('password <- "{}"', 12),
    ('password = b"{}"', 12),
    ("define('DB_PASSWORD', '{}');", 12),
    ('props.put("password", "{}");', 12),
    ("- name: DB_PASSWORD\n  value: {}\n", 12),
    ('{{"name": "API_TOKEN", "value": "{}"}}', 20),
    ("<key>password</key>\n<string>{}</string>", 12),
    ("<name>db.password</name><value>{}</value>", 12),
    ("<password><![CDATA[{}]]></password>", 12),
    ("password: |\n  {}\n", 12),
    ("**Password:** {}\n", 12),
    ("| password | {} |", 12),
    ("The password for the server is {}.", 12),
    ("DB_PASSWORD_PROD={}\n", 12),
    ("SECRET_KEY_BASE={}\n", 32),
    ("password1={}\n", 12),
    ("sshpass -p {} ssh root@host", 12),
    ("docker login -u bob -p {} registry", 12),
    ("redis-cli -a {} ping", 12),
    ("requirepass {}\n", 12),
    ("Passwort: {}\n", 12),
    ("mot de passe : {}\n", 12),
    ("contraseña: {}\n", 12),
]


def make_key_block(rng, key_type, headers, joint="\n", ends=True):
    lines = [
        "".join(rng.choices(ascii_letters + digits + "+/", k=64)) for _ in range(100)
    ]
    lines = [f"-----BEGIN {key_type}-----", *headers, *lines, "q8Zr2A=="]
    return joint.join(lines + ["=Tb7K", f"-----END {key_type}-----"] * ends)


def assert_found_and_redacted(spark, cases):
    docs = table(
        spark,
        [
            document(n, template.format(value))
            for n, (template, value) in enumerate(cases)
        ],
    )
    forest = starter_forest(spark)
    assert_rows(
        redact_secrets(docs, forest).select("doc_id", "text"),
        [(n, template.format("[SECRET]")) for n, (template, _) in enumerate(cases)],
    )
    assert_rows(
        find_secrets(docs, forest).select("doc_id", "start", "value"),
        [
            (n, template.format("\0").index("\0"), value)
            for n, (template, value) in enumerate(cases)
        ],
    )


def test_finds_and_redacts_secrets_without_false_positives(spark):
    secret_rows = [
        document(n, template.format(value))
        for n, (template, value) in enumerate(SECRETS)
    ]
    two_secret_row = document(
        None, f"{HARD_NEGATIVES[0]}, secret={HEX} and secret={RANDOM}", source=None
    )
    clean_rows = [
        document(100 + n, text) for n, text in enumerate(HARD_NEGATIVES)
    ] + EDGE_CASE_DOCUMENTS
    docs = table(spark, [*secret_rows, two_secret_row, two_secret_row, *clean_rows])
    forest = starter_forest(spark)

    expected = [
        (n, template.index("{}"), len(value), value)
        for n, (template, value) in enumerate(SECRETS)
    ]
    expected += [
        (None, two_secret_row[1].rindex(value), len(value), value)
        for value in (HEX, RANDOM)
    ] * 2
    assert_rows(
        find_secrets(docs, forest).select("doc_id", "start", "length", "value"),
        expected,
    )

    redacted = redact_secrets(docs, forest)
    assert redacted.dtypes == docs.dtypes
    expected = [
        (n, template.format("[SECRET]")) for n, (template, _) in enumerate(SECRETS)
    ]
    expected += [
        (None, f"{HARD_NEGATIVES[0]}, secret=[SECRET] and secret=[SECRET]")
    ] * 2
    assert_rows(
        redacted.select("doc_id", "text"), expected + [row[:2] for row in clean_rows]
    )


def test_detects_credentials_in_unseen_formats_and_nested_values(spark):
    rng = random.Random(0)
    cases = [
        (f"é {template}", "".join(rng.choices(ascii_letters + digits, k=length)))
        for template, length in UNSEEN_TEMPLATES * 20
    ]
    cases += [
        ("password={}", "x9K2q"),
        ("pwd: {}", "hunter2"),
        ("ftp://bob:{}@h", "p@s5W0rd"),
    ]
    cases += [("password={} next", "k3,Zq;8&x.T"), ('password: "{}"', "k3 Zq'8<xT9")]
    assert_found_and_redacted(spark, cases)


def test_redacts_entire_key_block_and_preserves_following_text(spark):
    rng = random.Random(0)
    encryption_headers = [
        "Proc-Type: 4,ENCRYPTED",
        f"DEK-Info: AES-128-CBC,{HEX[:32].upper()}",
        "",
    ]
    blocks = [
        make_key_block(rng, "RSA PRIVATE KEY", encryption_headers),
        make_key_block(rng, "RSA PRIVATE KEY", encryption_headers, joint=" "),
        make_key_block(
            rng, "PGP PRIVATE KEY BLOCK", ["Version: Tool v1.2", "Comment: a test", ""]
        ),
        make_key_block(rng, "OPENSSH PRIVATE KEY", [], joint="\r\n    "),
        make_key_block(rng, "PRIVATE KEY", [], joint="\\n"),
        make_key_block(rng, "PRIVATE KEY", [], joint='\\n" +\n  "'),
        re.sub(r"[\w+/]{60}", "\\g<0>\n", make_key_block(rng, "PRIVATE KEY", [])),
        make_key_block(rng, "EC PRIVATE KEY", [], ends=False),
    ]
    assert_found_and_redacted(
        spark, [("Here:\n{}\n\nAnd so it goes on.", key) for key in blocks]
    )


def test_merges_overlapping_candidates(spark):
    rng = random.Random(0)
    fragments = [
        *"==::&?@\"' \n;é😀",
        "://",
        "a",
        "b7",
        "key",
        " password ",
        RANDOM,
        "is ",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(120))) for _ in range(150)]
    docs = table(spark, [document(n, text) for n, text in enumerate(texts)])
    # This tree scores a candidate by its length alone.
    forest = SecretForest(("x[0] % 5 / 4",), ("word",))

    spans, overlap_count = [], 0
    for row in sorted(score_candidates(docs, forest).collect()):
        assert row.value == texts[row.doc_id][row.start :][: row.length]
        span = [row.doc_id, row.start, row.start + row.length, row.score]
        if (
            row.score >= 0.5
            and spans
            and spans[-1][0] == row.doc_id
            and row.start < spans[-1][2]
        ):
            spans[-1][2:], overlap_count = (
                map(max, spans[-1][2:], span[2:]),
                overlap_count + 1,
            )
        elif row.score >= 0.5:
            spans.append(span)
    actual = find_secrets(docs, forest).selectExpr(
        "doc_id", "start", "start + length", "score"
    )
    assert overlap_count > 20
    assert_rows(actual, spans)

    for doc_id, start, end, _ in reversed(spans):
        texts[doc_id] = f"{texts[doc_id][:start]}[SECRET]{texts[doc_id][end:]}"
    assert_rows(
        redact_secrets(docs, forest).select("doc_id", "text"), list(enumerate(texts))
    )


def test_redaction_handles_many_candidates_and_long_candidates(spark):
    texts = [
        "é a=1 " * 20_000,
        "key=" * 50_000,
        "a=" + "b.c," * 50_000 + "d",
        "key" + " " * 10**6,
    ]
    docs = table(spark, [document(n, text) for n, text in enumerate(texts)])
    redacted = redact_secrets(docs, SecretForest(("1D",), ("word",)), marker="_")
    actual = dict(redacted.select("doc_id", "text").collect())
    assert [actual[n] for n in range(3)] == ["é a=_ " * 20_000, "key=_", "a=_"]


def test_invalid_utf8_preserves_offsets_and_is_replaced_only_in_redacted_docs(spark):
    docs = spark.sql(
        f"""SELECT 1 AS doc_id, '' AS source, string(X'FFC3') || rest AS text
        FROM VALUES (' a=b'), (' secret={HEX} b') AS texts(rest)"""
    )
    redacted = redact_secrets(docs, starter_forest(spark)).selectExpr("binary(text)")
    assert_rows(
        redacted, [(b"\xff\xc3 a=b",), ("\ufffd\ufffd secret=[SECRET] b".encode(),)]
    )


def test_sql_forest_scores_match_fitted_model(spark):
    # A fitted model references its session, which is serializable only if it has no observations.
    findings = generate_synthetic_findings(spark.newSession()).where(
        "xxhash64(value) % 10 = 0"
    )
    findings = findings.withColumns(
        {
            "features": array_to_vector(build_feature_array()),
            "label": expr("int(is_secret)"),
        }
    )
    model = RandomForestClassifier(numTrees=7, maxDepth=8, seed=1).fit(findings)
    score_sql = SecretForest.from_model(spark, model).score(
        "struct(value, before, after, path)"
    )
    scores = model.transform(findings).select(
        vector_to_array("probability")[1], expr(score_sql)
    )
    expected, actual = zip(*scores.collect())
    assert len(set(expected)) > 50 and actual == pytest.approx(expected, abs=1e-12)


def test_candidate_context_includes_adjacent_candidates(spark):
    # Closely spaced fake credentials.
    texts = [
        f"Authorization: Bearer {RANDOM}\nAccept: application/json",
        " ".join(f"😀{'é' * (n % 7)}=value{n}" for n in range(120)),
        "://a:b@" * 70,
        f"{RANDOM} {HEX * 3} {prose(2, 30)} {HEX} {RANDOM}",
    ]
    docs = table(spark, [document(n, text) for n, text in enumerate(texts)])
    rows = score_candidates(docs, starter_forest(spark)).collect()
    assert {row.doc_id for row in rows} == {0, 1, 2, 3}
    for row in rows:
        assert row.before == texts[row.doc_id][: row.start][-CHARS_BEFORE:]
        assert row.after == texts[row.doc_id][row.start + row.length :][:CHARS_AFTER]


def test_training_contexts_are_classified_correctly_as_full_documents(spark):
    secret_contexts = secret_examples._SECRET_CONTEXTS
    benign_contexts = secret_examples._BENIGN_CONTEXTS
    contexts = (
        secret_contexts
        + benign_contexts
        + secret_examples._NEUTRAL_CONTEXTS
        + secret_examples._ASSIGNMENT_CONTEXTS
    )
    # Both values are fake, and neither has a provider prefix.
    cases = list(
        enumerate((context, value) for context in contexts for value in (HEX, RANDOM))
    )
    docs = table(
        spark,
        [document(n, context.replace("|", value)) for n, (context, value) in cases],
    )
    docs = docs.selectExpr("*", "1 AS tails", "1 AS heads")
    forest = starter_forest(spark)

    expected = [
        (n, context.index("|"), value)
        for n, (context, value) in cases
        if context in secret_contexts
    ]
    assert_rows(find_secrets(docs, forest).select("doc_id", "start", "value"), expected)
    expected = [
        (n, context.replace("|", "[SECRET]" if context in secret_contexts else value))
        for n, (context, value) in cases
    ]
    assert_rows(redact_secrets(docs, forest).select("doc_id", "text"), expected)


def test_detects_all_keys_in_common_formats(spark):
    rng = random.Random(0)
    formats = [
        ("AKIA{}", ascii_uppercase + digits, 16),
        ("password={}", hexdigits[:16], 18),
    ]
    formats += [
        ("api_key: {}", ascii_letters + digits, 24),
        ("sk-{}", ascii_letters + digits, 32),
    ]
    texts = [
        template.format("".join(rng.choices(alphabet, k=length)))
        for template, alphabet, length in formats * 500
    ]
    docs = table(spark, [document(n, f"as {text} in") for n, text in enumerate(texts)])
    assert find_secrets(docs, starter_forest(spark)).count() == len(texts)


def test_file_path_determines_whether_bare_random_string_is_secret(spark):
    paths = ["app/.env", "docs/intro.md"]
    docs = table(
        spark, [document(n, f"a {RANDOM} b", source=p) for n, p in enumerate(paths)]
    )
    assert [
        row.path for row in find_secrets(docs, starter_forest(spark)).collect()
    ] == paths[:1]


def test_forest_accuracy_on_unseen_findings(spark):
    unseen = generate_synthetic_findings(spark, seed=1).select(
        struct("*").alias("finding")
    )
    is_correct = (
        f"({starter_forest(spark).score('finding')} >= 0.5) = finding.is_secret"
    )
    assert unseen.selectExpr(f"avg(int({is_correct}))").first()[0] > 0.97


def test_forest_learns_from_custom_labelled_findings(spark):
    labelled = [
        (f"{HEX}{n}", ["id: ", None][n % 2], None, None, n % 2 == 0) for n in range(40)
    ]
    labelled += [labelled[0], (None, None, None, None, False), (HEX, "", "", "", None)]
    forest = train_secret_forest(table(spark, labelled, FINDINGS_SCHEMA), trees=5)
    docs = table(spark, [document(1, f"id: {HEX}"), document(2, HEX)])
    assert [row.doc_id for row in find_secrets(docs, forest).collect()] == [1]


@pytest.mark.parametrize("labelled, found", [([], 1), ([(HEX, "", "", "", False)], 0)])
def test_prediction_is_constant_when_a_class_is_missing(spark, labelled, found):
    forest = train_secret_forest(table(spark, labelled, FINDINGS_SCHEMA))
    assert find_secrets(table(spark, [document(1, HEX)]), forest).count() == found
    assert find_secrets(table(spark, []), forest).count() == 0


@pytest.mark.parametrize("operator", [find_secrets, redact_secrets])
def test_scan_plan_has_no_python_udf_or_shuffle(spark, small_folder, operator):
    docs = queries.read_table(spark, small_folder, "documents")
    plan = executed_plan(operator(docs, starter_forest(spark)))
    assert not re.search("Python|Pandas|Arrow|Exchange", plan)


def test_leaked_secrets_query_finds_tokens_in_sample_documents(spark, medium_folder):
    pattern = re.compile(r'(?i)(?<=token = ")\w+|(?<=password=)\w+|AKIA\w{16}')
    expected = [
        (row["doc_id"], match.start(), len(match[0]))
        for row in sample_rows(medium_folder, "documents")
        for match in pattern.finditer(row["text"])
    ]
    actual = queries.leaked_secrets(spark, medium_folder).select(
        "doc_id", "start", "length"
    )
    assert expected
    assert_rows(actual, expected)
