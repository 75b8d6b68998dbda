"""Tests for secret candidate extraction and the random forest classifier. All credentials here are fake."""

import random
import re
import string
from itertools import groupby, pairwise

import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Vectors

from millrace.llm.queries import secret_findings
from millrace.llm.secret_examples import generate_labelled_findings
from millrace.llm.secret_scan import (
    DICTIONARY,
    SecretForest,
    find_candidates,
    fit_secret_forest,
    score_findings,
    scan_secrets,
    with_features,
)
from tests.llm import plain
from tests.support import assert_rows, stored_rows

FINDINGS_SCHEMA = (
    "path string, before string, value string, after string, is_secret boolean"
)
NON_SECRET_NAMES = (
    "pubkey",
    "publickey",
    "cachekey",
    "partitionkey",
    "ssh-rsa",
    "base64",
    "image",
    "thumbnail",
)


def make_findings(seed: int, count: int) -> list[tuple]:
    """Generate secrets, plus false positives that each differ by one signal: context, dictionary words or path."""
    rng, rows = random.Random(seed), []
    for _ in range(count):
        alphabet = rng.choice(
            [string.hexdigits[:16], string.ascii_letters + string.digits]
        )
        key = "".join(rng.choices(alphabet, k=rng.randint(20, 48)))
        identifier = "".join(word.title() for word in rng.sample(DICTIONARY, 6))
        prefix = rng.choice(['token = "', "API_KEY=", "password: '"])
        variants = [
            ("app/settings.py", prefix, key, '"', True),
            (None, prefix, key, None, True),
            ("app/settings.py", rng.choice(["commit ", 'sha256 = "']), key, " ", False),
            (None, prefix, identifier, '"', False),
            ("tests/fixtures.py", prefix, key, '"', False),
        ]
        rows.append(rng.choice(variants))
    return rows


@pytest.fixture(scope="module")
def forest(spark):
    unlabelled = [(None, None, None, None, None)]
    return fit_secret_forest(
        plain.create_dataframe(
            spark, make_findings(1, 1500) + unlabelled, FINDINGS_SCHEMA
        ),
        max_training_rows=1000,
    )


def test_forest_is_accurate_on_held_out_findings(spark, forest):
    scored = score_findings(
        plain.create_dataframe(spark, make_findings(2, 500), FINDINGS_SCHEMA),
        forest,
        "is_secret",
    ).collect()
    for is_secret in (True, False):
        correct = [
            (row.probability >= 0.5) == is_secret
            for row in scored
            if row.is_secret == is_secret
        ]
        assert sum(correct) / len(correct) > 0.97


def test_fit_does_not_depend_on_partitioning(spark, forest):
    findings = plain.create_dataframe(spark, make_findings(1, 1500), FINDINGS_SCHEMA, 7)
    assert fit_secret_forest(findings, max_training_rows=1000) == forest


def test_candidate_positions_are_character_offsets(spark):
    values = ["Zk39dLq0Vb7xPw21mA==", "hunter2!x", "s3cr3t#pw", "abc.def.ghi"]
    text = '😀 é {} and pwd: "{}" at db://me:{}@host, x={} but not averyveryverylongword or a="short"'.format(
        *values
    )
    candidates = find_candidates(plain.create_dataframe(spark, [(1, text, "p")]))
    assert_rows(
        candidates.select("start", "value"),
        [(text.index(value), value) for value in values],
    )


def test_context_includes_adjacent_candidates(spark):
    key = "9f2c41d07be35a68c1904e7fd23ab85c60e1f974"
    texts = [
        f'GITHUB_ACCESS_TOKEN={key}\n😀 é TWILIO_AUTH_TOKEN = "{key[:32]}"',
        ":s3cr3t@" * 30,
        f"{key * 3} " * 3,
    ]
    candidates = find_candidates(
        plain.create_dataframe(
            spark, [(doc_id, text, "") for doc_id, text in enumerate(texts)]
        )
    ).collect()
    assert len(candidates) == 4 + 30 + 3
    for row in candidates:
        text, end = texts[row.doc_id], row.start + len(row.value)
        assert (row.before, row.after) == (text[: row.start][-48:], text[end:][:48])


def test_unquoted_config_values_are_candidates(spark):
    prefixes = [
        "password: ",
        "password = ",
        "pwd:",
        "db.Password\t=\t",
        '"api_key": ',
        f"secret-id{' ' * 12}=   ",
    ]
    cases = [
        (f"{prefix}{value}\n", value)
        for prefix in prefixes
        for value in ("Tr0ub4dor&3", "Zk39dLq0Vb7xPw21mA!pass")
    ]
    cases += [
        ('password:    "S3cr3t!pass"', "S3cr3t!pass"),
        ("auth_url: db://me:s3cr3t#pw@host", "s3cr3t#pw"),
        ("secrets: admin=S3cr3t!pass", "S3cr3t!pass"),
        ("Note: something", None),
        ("password:\nsomething", None),
    ]
    candidates = find_candidates(
        plain.create_dataframe(
            spark, [(doc_id, text, "") for doc_id, (text, _) in enumerate(cases)]
        )
    )
    expected = [
        (doc_id, text.index(value), value)
        for doc_id, (text, value) in enumerate(cases)
        if value
    ]
    assert_rows(candidates.select("doc_id", "start", "value"), expected)


def test_scan_distinguishes_secrets_from_false_positives_in_edge_cases(spark, forest):
    key = "9f2c41d07be35a68c1904e7fd23ab85c60e1f974"
    rows = [
        (1, "word " * 200_000 + f'token = "{key}"', "app/settings.py"),
        (2, f"fixed in commit {key}.", "app/settings.py"),
        (3, 'token = "ReplaceThisWithYourAccessToken"', None),
        *[(None, f"API_KEY={key}", None)] * 2,
        *plain.EDGE_CASE_DOCS,
    ]
    report = scan_secrets(
        plain.with_conflicting_columns(plain.create_dataframe(spark, rows)), forest
    )
    expected = [
        (1, 1_000_009, 40, "9f2c", True),
        (2, 16, 40, "9f2c", False),
        (3, 9, 30, "Repl", False),
    ]
    assert_rows(
        report.drop("probability"), expected + [(None, 8, 40, "9f2c", True)] * 2
    )


def test_scan_plan_has_no_python_udfs_or_shuffles(spark, forest, small_dir):
    report = scan_secrets(spark.read.parquet(f"{small_dir}/documents.parquet"), forest)
    plan = report._jdf.queryExecution().executedPlan()
    assert not re.search("Python|Arrow|Pandas|RDD|UDF|Exchange", plan.toString())


@pytest.mark.parametrize("labels", [[], [True], [False, None]])
def test_fit_requires_both_classes(spark, labels):
    with pytest.raises(ValueError, match="both secrets and false positives"):
        fit_secret_forest(
            plain.create_dataframe(
                spark, [("", "", "x", "", label) for label in labels], FINDINGS_SCHEMA
            )
        )


def test_scan_handles_empty_input(spark, forest):
    assert scan_secrets(plain.create_dataframe(spark, []), forest).collect() == []


def reference_features(path, before, value, after) -> list[float]:
    """Compute the feature vector character by character in plain Python."""
    path, before, after = ((text or "").lower() for text in (path, before, after))
    charsets = string.ascii_lowercase, string.ascii_uppercase, string.digits
    char_classes = "".join(
        next(("aA0"[i] for i, charset in enumerate(charsets) if char in charset), "?")
        for char in value
    )
    letter_types = [
        "v" if char.lower() in "aeiou" else "c" if char_class in "aA" else "?"
        for char, char_class in zip(value, char_classes)
    ]
    transitions, n_dictionary_chars, position = (
        ["".join(pair) for pair in pairwise(char_classes)],
        0,
        0,
    )
    while position < len(value):
        match_length = max(
            (
                len(word)
                for word in DICTIONARY
                if value.lower().startswith(word, position)
            ),
            default=0,
        )
        n_dictionary_chars, position = (
            n_dictionary_chars + match_length,
            position + max(match_length, 1),
        )
    counts = [
        len(list(groupby(char_classes))),
        sum(transition in ("0a", "0A", "a0", "A0") for transition in transitions),
        transitions.count("aA"),
        sum(set(pair) == {"v", "c"} for pair in pairwise(letter_types)),
        sum(left == right for left, right in pairwise(value)),
        *(char_classes.count(char_class) for char_class in "0A"),
        *(sum(char in separators for char in value) for separators in ("-_/.", " ")),
        n_dictionary_chars,
    ]

    def contains_any(text: str, words: str) -> bool:
        return any(word in text for word in words.split())

    secret_words = (
        "secret token passw passphrase pwd credential auth bearer private key"
    )
    name = before.rstrip(" =:\"',")
    last_word = re.split(r"\W", name)[-1] * (name != before)
    flags = [
        contains_any(path, "test example sample fixture mock doc/ docs/")
        or path.endswith(".md"),
        contains_any(path, ".env conf settings secret credential deploy")
        or path.endswith((".yml", ".yaml", ".ini")),
        contains_any(path, "lock vendor node_modules dist/ .min.")
        or path.endswith(".sum"),
        contains_any(last_word, secret_words),
        contains_any(last_word, "pass pwd"),
        name.replace("_", "").endswith(NON_SECRET_NAMES),
        contains_any(before, secret_words),
        contains_any(
            before,
            "sha2 sha5 md5 hash checksum digest commit revision etag integrity uuid version card order trace",
        ),
        contains_any(
            before + value.lower() + after,
            "example sample dummy fake placeholder your change xxxx",
        ),
        before.removesuffix('"').removesuffix("'").rstrip().endswith(("=", ":")),
        after.startswith("@"),
    ]
    return [
        len(value),
        *(count / max(len(value), 1) for count in counts),
        *map(float, flags),
    ]


def test_features_match_reference_and_probabilities_match_tree_votes(spark):
    rows = [
        *map(tuple, generate_labelled_findings(spark, 300).collect()),
        (None, None, "", None, False),
    ]
    findings = plain.create_dataframe(
        spark,
        [(i, *row) for i, row in enumerate(rows)],
        f"number bigint, {FINDINGS_SCHEMA}",
    )
    features = [reference_features(*row[:4]) for row in rows]
    features_df = with_features(
        findings, DICTIONARY, "number", "double(is_secret) AS label"
    )
    assert_rows(features_df.select("number", "features"), enumerate(features))
    training_df = features_df.where("number < 150").withColumn(
        "features", array_to_vector("features")
    )
    model = RandomForestClassifier(numTrees=3, seed=1).fit(training_df)
    trees = model.trees
    vote_fractions = [
        sum(tree.predict(Vectors.dense(vector)) for tree in trees) / 3
        for vector in features[150:]
    ]
    scored = score_findings(
        findings.where("number >= 150"), SecretForest.of(model), "number"
    )
    assert len(set(vote_fractions)) == 4
    assert_rows(scored.select("number", "probability"), enumerate(vote_fractions, 150))


@pytest.fixture(scope="module")
def example_forest(spark):
    return fit_secret_forest(generate_labelled_findings(spark))


def test_example_forest_flags_exactly_the_tokens_in_sample_documents(
    spark, example_forest, data_dir
):
    expected = {
        (row["doc_id"], match.start(1))
        for row in stored_rows(data_dir, "documents")
        for match in re.finditer(r'(?i)token = "([0-9a-f]{40})"', row["text"])
    }
    report = scan_secrets(
        spark.read.parquet(f"{data_dir}/documents.parquet"), example_forest
    ).collect()
    assert {(row.doc_id, row.start) for row in report if row.is_secret} == expected
    assert len(report) > 2 * len(expected) > 0


def test_example_forest_classifies_handwritten_cases(spark, example_forest):
    key = "9f2c41d07be35a68c1904e7fd23ab85c60e1f974"
    encoded = "Zk39dLq0Vb7xPw21mA+Qe8RtY5uHs4JcN6oG/1fWzXb2KpD7aMv0"
    assignments = [
        ("GITHUB_ACCESS_TOKEN", key),
        ("TWILIO_AUTH_TOKEN", key[:32]),
        ("token", key),
        ("private_key", encoded),
    ]
    cases = {
        template.format(name, value): [value]
        for name, value in assignments
        for template in ("{}={}", '{} = "{}"')
    }
    prefixes = "password: ", "password = ", "password        =  "
    cases |= {
        prefix + value: [value]
        for prefix in prefixes
        for value in ("Tr0ub4dor&3", "S3cr3t!pass", "hunter2")
    }
    cases |= {
        prefix + value: []
        for prefix in prefixes
        for value in ("changeme", "<insert-password>", "required")
    }
    cases |= {
        'passphrase = "correct horse battery staple"': ["correct horse battery staple"],
        f'url = "https://maps.invalid/v2/find?city=Lisbon&key={key}&format=geojson"': [
            key
        ],
        f"RELEASE_COMMIT_HASH={key}": [],
        f"fixed in commit {key}": [],
        f'public_key = "{encoded}"': [],
        f"ssh-ed25519 AAAAC3NzaC1lZDI1NTE5{encoded} me@host": [],
        f'cache_key = "{key}"': [],
        f'<img src="data:image/png;base64,iVBORw0KGgoAAAANSUhEUg{encoded}==">': [],
    }
    docs = plain.create_dataframe(
        spark, [(doc_id, text, "src/app.py") for doc_id, text in enumerate(cases)]
    )
    findings = scan_secrets(docs, example_forest).where("is_secret").collect()
    flagged = [
        [text[row.start :][: row.length] for row in findings if row.doc_id == doc_id]
        for doc_id, text in enumerate(cases)
    ]
    assert dict(zip(cases, flagged)) == cases


def test_findings_do_not_depend_on_other_documents(spark, example_forest, tmp_path):
    doc = (
        0,
        'token = "9f2c41d07be35a68c1904e7fd23ab85c60e1f974" and 7be35a68c1904e7fd23ab85c60e1f9749f2c41d0',
        "web",
    )
    plain.create_dataframe(spark, [doc]).write.parquet(f"{tmp_path}/documents.parquet")
    corpus = plain.create_dataframe(
        spark, [doc, *((doc_id, "other words", "web") for doc_id in range(1, 10_000))]
    )
    assert_rows(
        secret_findings(spark, str(tmp_path)),
        scan_secrets(corpus, example_forest).collect(),
    )
