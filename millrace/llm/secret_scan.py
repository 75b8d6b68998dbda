"""Secret scanning, with a random forest that filters out false positives.

A high-recall regex finds candidates: long opaque tokens and values assigned to a name. Most are
checksums, identifiers or placeholders. A random forest, trained on hand-labelled findings, separates
them from credentials by length, character transitions, dictionary coverage, path and neighbouring
words. Candidate extraction, features and inference are all SQL expressions, so a scan is a single
pass in the JVM without a shuffle.

An assigned value is quoted or directly follows ``=``. After a name containing a keyword like "password" or
"token", it may also appear unquoted after ``=`` or ``:`` with surrounding whitespace, as in YAML and INI files,
be as short as six characters, or be a quoted phrase. In a URL, the password and each query parameter are
matched separately.

A *finding* is a row of ``path``, ``before``, ``value`` and ``after``; nulls are treated as empty strings.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from millrace.functions.sql import array, literal, struct
from millrace.llm.text_sql import count_matches, let, matches_with_offsets
from millrace.runtime import materialize

CONTEXT_CHARS = 48
MAX_TRAINING_ROWS = 10_000

_FINDING_COLUMNS = ("path", "before", "value", "after")
_MIN_CANDIDATE_LENGTH = 6
_SECRET_KEYWORDS = (
    "(?i)secret|token|passw|passphrase|pwd|credential|auth|bearer|private|key"
)
_BLANKS = rf"[ \t]{{0,{CONTEXT_CHARS}}}"
_TOKEN_CHAR = "[A-Za-z0-9+/_-]"
_VALUE_CHAR = r"[\p{Graph}&&[^\"'`,;]]"
_URL = r"(?:[\w+.-]++:){0,2}//"
_QUERY_PARAM_PREFIX = rf"[?&][\w.-]{{1,{CONTEXT_CHARS}}}="
_AFTER_OPENING_QUOTE = rf"(?<=[\"'])(?<=[=:]{_BLANKS}.)(?!{_URL})"
_QUOTED_VALUE = rf"{_AFTER_OPENING_QUOTE}{_VALUE_CHAR}{{8,}}+(?=[\"'])"
_BARE_VALUE = rf"(?<==)(?<!{_QUERY_PARAM_PREFIX})(?!{_URL}){_VALUE_CHAR}{{8,}}+"
_QUERY_PARAM_VALUE = (
    rf"(?<==)(?<={_QUERY_PARAM_PREFIX})[{_VALUE_CHAR}&&[^&#<>)]]{{8,}}+"
)
_URL_PASSWORD = rf"(?<=:)[\p{{Graph}}&&[^@/:]]{{{_MIN_CANDIDATE_LENGTH},}}+(?=@)"
_SECRET_NAME = rf"(?:{_SECRET_KEYWORDS})[\w.-]{{0,{CONTEXT_CHARS}}}[\"']?"
# Don't match a URL or nested assignment as a whole, so that the credential inside it is found.
_URL_OR_ASSIGNMENT = rf"{_URL}|[\w.(-]++={_VALUE_CHAR}{{8}}"
_SECRET_ASSIGNMENT_PREFIX = rf"{_SECRET_NAME}{_BLANKS}[=:]{_BLANKS}"
# An unquoted YAML or INI value. The cheap first lookbehind rejects ordinary words before the expensive one runs.
_ASSIGNED_SECRET = rf"(?<=[=:]|[=: \t][ \t])(?={_VALUE_CHAR}{{{_MIN_CANDIDATE_LENGTH}}})(?<={_SECRET_ASSIGNMENT_PREFIX})(?!{_URL_OR_ASSIGNMENT}){_VALUE_CHAR}++"
_QUOTED_PASSPHRASE = rf"{_AFTER_OPENING_QUOTE}(?<={_SECRET_ASSIGNMENT_PREFIX}.)[^\"'\r\n]{{{_MIN_CANDIDATE_LENGTH},}}+(?=[\"'])"
# Sixteen or more token characters, with a digit or uppercase letter after the first character.
_OPAQUE_TOKEN = (
    rf"(?={_TOKEN_CHAR}{{16}})(?=.[a-z+/_-]*+[A-Z0-9]){_TOKEN_CHAR}++={{0,2}}"
)
_CANDIDATE_PATTERNS = (
    _QUOTED_VALUE,
    _QUOTED_PASSPHRASE,
    _QUERY_PARAM_VALUE,
    _BARE_VALUE,
    _URL_PASSWORD,
    _ASSIGNED_SECRET,
    _OPAQUE_TOKEN,
)
CANDIDATE_PATTERN = f"(?<!{_TOKEN_CHAR})(?:{'|'.join(_CANDIDATE_PATTERNS)})"

# Common English and programming words, which occur in identifiers and placeholders but not in random keys.
DICTIONARY = tuple("""
    abstract access account action add admin all and api app application array auth base bean body buffer build button
    cache call change check class client cloud code config connection container content context control core count
    create current custom data date debug default delete demo dev document dummy element enter entry error event
    example exception factory fake false field file filter find for form format from function get group handler header
    here home host http image index info init input insert instance interface internal item java json key layout
    length level lib line link list load local log main manager map message method mode model module name new node
    none not null number object option order out package page param parse pass password path place placeholder
    private process prod project property provider public query read real redacted release replace report request
    resource response result root run sample script secret server service session set settings source src start
    state static status store stream string style system table task temp template test text the this time token
    true type update url user util value version view web with word work write xxx your
    """.split())

_NON_SECRET_WORDS = r"(?i)sha\d|md5|hash|sum\b|digest|commit|revision|etag|integrity|uuid|version|card|order|trace"
# Text that precedes non-secret keys and embedded files.
_PUBLIC_DATA_PREFIX = r"(?i)((pub|public|cache|primary|foreign|sort|partition)[_ -]?key|ssh-\w+|base64|image|thumbnail)\W{1,8}$"
_PLACEHOLDER_WORDS = "(?i)example|sample|dummy|fake|placeholder|your|change|xxxx"


def _features(dictionary: Sequence[str]) -> dict[str, str]:
    """Map each feature name to a SQL expression over the finding columns."""

    def matches_per_char(pattern: str) -> str:
        return f"{count_matches('value', pattern)} / greatest(length(value), 1)"

    def has_match(column: str, pattern: str) -> str:
        return f"regexp_like({column}, {literal(pattern)})"

    dictionary_pattern = literal(
        "|".join(map(re.escape, sorted(dictionary, key=len, reverse=True)))
    )
    unmatched_text = f"regexp_replace(lower(value), {dictionary_pattern}, '')"
    return {
        "length": "length(value)",
        "class_transitions": matches_per_char("[a-z]+|[A-Z]+|[0-9]+|[^a-zA-Z0-9]+"),
        "digit_transitions": matches_per_char("[0-9](?=[a-zA-Z])|[a-zA-Z](?=[0-9])"),
        "case_transitions": matches_per_char("[a-z](?=[A-Z])"),
        "vowel_transitions": matches_per_char(
            "(?i)[aeiou](?=[b-df-hj-np-tv-z])|[b-df-hj-np-tv-z](?=[aeiou])"
        ),
        "repeat_transitions": matches_per_char(r"(.)(?=\1)"),
        "digit_share": matches_per_char("[0-9]"),
        "upper_share": matches_per_char("[A-Z]"),
        "separator_share": matches_per_char("[-_/.]"),
        "blank_share": matches_per_char(" "),
        "dictionary_coverage": f"(length(value) - length({unmatched_text})) / greatest(length(value), 1)",
        "path_is_example": has_match(
            "path", r"(?i)test|example|sample|fixture|mock|docs?/|\.md$"
        ),
        "path_is_settings": has_match(
            "path",
            r"(?i)\.env|conf|settings|secret|credential|deploy|\.(ya?ml|ini|properties)$",
        ),
        "path_is_generated": has_match(
            "path", r"(?i)lock|vendor|node_modules|dist/|\.sum$|\.min\."
        ),
        "secret_word_adjacent": has_match(
            "before", rf"({_SECRET_KEYWORDS})\w*[ \t]*\W{{1,6}}[ \t]*[\"']?$"
        ),
        "password_word_adjacent": has_match("before", r"(?i)(pass|pwd)\w*\W+$"),
        "open_data_adjacent": has_match("before", _PUBLIC_DATA_PREFIX),
        "secret_word_near": has_match("before", _SECRET_KEYWORDS),
        "harmless_word_near": has_match("before", _NON_SECRET_WORDS),
        "placeholder_word_near": has_match(
            "concat(before, value, after)", _PLACEHOLDER_WORDS
        ),
        "assigned": has_match("before", r"[=:][ \t]*[\"']?$"),
        "before_host": has_match("after", "^@"),
    }


def with_features(
    findings: DataFrame, dictionary: Sequence[str], *extra_cols: str
) -> DataFrame:
    """Return the finding columns and ``extra_cols``, plus the ``features`` array used as model input."""
    filled_df = findings.selectExpr(
        *extra_cols, *(f"coalesce({name}, '') AS {name}" for name in _FINDING_COLUMNS)
    )
    return filled_df.selectExpr(
        "*",
        f"{array(f'double({sql})' for sql in _features(dictionary).values())} AS features",
    )


@dataclass(frozen=True)
class SecretForest:
    """A fitted random forest.

    Each node is (feature, threshold, left, right). A child is a node index, or -1 - class for a leaf.
    """

    nodes: Sequence[tuple[int, float, int, int]]
    roots: Sequence[int]
    depth: int
    dictionary: Sequence[str]

    @classmethod
    def of(
        cls,
        model: RandomForestClassificationModel,
        dictionary: Sequence[str] = DICTIONARY,
    ) -> "SecretForest":
        """Extract the trees from an MLlib model fitted on the output of ``with_features``."""
        nodes = []
        lines = iter(model.toDebugString.splitlines())
        roots = [
            _parse_tree(lines, nodes)
            for line in lines
            if line.lstrip().startswith("Tree ")
        ]
        return cls(nodes, roots, model.getMaxDepth(), dictionary)

    def vote_share(self, features: str) -> str:
        """Return SQL for the fraction of trees that classify a feature array as a secret."""
        node_table = array(
            struct(
                {
                    "feature": str(feature),
                    "threshold": literal(threshold),
                    "low": str(left),
                    "high": str(right),
                }
            )
            for feature, threshold, left, right in self.nodes or [(0, 0.0, 0, 0)]
        )
        next_node = "if(_features[_nodes[_at].feature] <= _nodes[_at].threshold, _nodes[_at].low, _nodes[_at].high)"
        leaf = f"aggregate(sequence(0, {self.depth}), _root, (_at, _step) -> if(_at < 0, _at, {next_node}))"
        votes = f"aggregate({array(map(str, self.roots))}, 0, (_votes, _root) -> _votes - 1 - {leaf})"
        return let(
            f"{votes} / {len(self.roots)}", _features=features, _nodes=node_table
        )


def _parse_tree(lines: Iterator[str], nodes: list) -> int:
    """Parse one tree from an MLlib debug string, append its nodes to ``nodes`` and return its root."""
    line = next(lines)
    if not (split := re.search(r"If \(feature (\d+) <= (\S+)\)", line)):
        return -1 - int(float(line.partition("Predict:")[2]))
    left = _parse_tree(lines, nodes)
    _ = next(lines)
    right = _parse_tree(lines, nodes)
    nodes.append((int(split[1]), float(split[2]), left, right))
    return len(nodes) - 1


def fit_secret_forest(
    labelled_findings: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    n_trees: int = 31,
    max_depth: int = 10,
    dictionary: Sequence[str] = DICTIONARY,
    seed: int = 0,
) -> SecretForest:
    """Train on findings with a boolean ``is_secret`` label, ignoring rows where it is null.

    Uses at most ``max_training_rows``, sampled by content hash. Raises ``ValueError`` unless the sample has both
    secrets and false positives, since the model would otherwise predict the same class for every candidate.
    """
    findings = labelled_findings.filter("is_secret IS NOT NULL").select(
        *_FINDING_COLUMNS, "is_secret"
    )
    sampled_df = (
        findings.selectExpr("*", f"xxhash64({seed}, *) AS draw")
        .orderBy("draw")
        .limit(max_training_rows)
    )
    features_df = with_features(sampled_df, dictionary, "is_secret")
    training_df = materialize(
        features_df.selectExpr("features", "double(is_secret) AS label"),
        "secret-features",
    )
    if training_df.select("label").distinct().count() < 2:
        raise ValueError("The labelled findings need both secrets and false positives")
    vectorized_df = training_df.withColumn("features", array_to_vector("features"))
    classifier = RandomForestClassifier(numTrees=n_trees, maxDepth=max_depth, seed=seed)
    return SecretForest.of(classifier.fit(vectorized_df), dictionary)


def _with_context(matches: str) -> str:
    """Return SQL that sets each match's ``before`` and ``after`` to the ``CONTEXT_CHARS`` characters on each side.

    The context is concatenated from neighbouring matches and gaps, since ``substr`` would rescan the text per match.
    """
    max_neighbours = -(-CONTEXT_CHARS // _MIN_CANDIDATE_LENGTH)
    preceding = f"array_join(slice(_tails, greatest(_place - {max_neighbours}, 0) + 1, least(_place, {max_neighbours})), '')"
    following = f"array_join(slice(_heads, _place + 2, {max_neighbours}), '')"
    finding = struct(
        {
            "start": "_match.start",
            "value": "_match.value",
            "before": f"right({preceding} || _match.before, {CONTEXT_CHARS})",
            "after": f"left(_match.after || {following}, {CONTEXT_CHARS})",
        }
    )
    return let(
        f"transform(_matches, (_match, _place) -> {finding})",
        _matches=matches,
        _tails=f"transform(_matches, _match -> right(_match.before || _match.value, {CONTEXT_CHARS}))",
        _heads=f"transform(_matches, _match -> left(_match.value || _match.after, {CONTEXT_CHARS}))",
    )


def find_candidates(docs: DataFrame, path_expr: str = "source") -> DataFrame:
    """Return one finding per candidate, with ``doc_id`` and the zero-based character offset ``start``.

    ``path_expr`` is a SQL expression. The context is ``CONTEXT_CHARS`` characters on each side and includes other
    candidates, because a long variable name is itself a candidate. A null or empty text produces no rows.
    """
    texts_df = docs.selectExpr(
        "doc_id", f"string({path_expr}) AS path", "string(text) AS text"
    )
    candidates = matches_with_offsets(
        "text", literal(CANDIDATE_PATTERN), "length({})".format
    )
    findings = texts_df.selectExpr(
        "doc_id", "path", f"inline({_with_context(candidates)})"
    )
    return findings.select("doc_id", "start", "path", "value", "before", "after")


def score_findings(
    findings: DataFrame, forest: SecretForest, *extra_cols: str
) -> DataFrame:
    """Return the finding columns and ``extra_cols``, plus the predicted ``probability`` that each is a secret."""
    features_df = with_features(findings, forest.dictionary, *extra_cols)
    return features_df.selectExpr(
        "* EXCEPT (features)", f"{forest.vote_share('features')} AS probability"
    )


def scan_secrets(
    docs: DataFrame,
    forest: SecretForest,
    path_expr: str = "source",
    threshold: float = 0.5,
) -> DataFrame:
    """Return the location and prediction for every candidate; ``is_secret`` is false for false positives.

    Values are redacted: ``hint`` is a prefix of at most four characters and at most a quarter of the value.
    Duplicate rows each report their own candidates, and a null doc_id or path is allowed.
    """
    return score_findings(
        find_candidates(docs, path_expr), forest, "doc_id", "start"
    ).selectExpr(
        "doc_id",
        "start",
        "bigint(length(value)) AS length",
        "left(value, int(least(4, length(value) DIV 4))) AS hint",
        "probability",
        f"probability >= {literal(threshold)} AS is_secret",
    )
