"""Synthetic labelled findings for training the secret classifier when no labelled data is available.

Findings are generated deterministically from hashes of the row ID, so they contain no real credentials and are
independent of the scanned corpus. Hand-labelled findings from your own data are better and can be added to these.
"""

from pyspark.sql import DataFrame, SparkSession

from millrace.functions.sql import array, literal, struct
from millrace.llm.secret_scan import CONTEXT_CHARS


def _number(salt: str, upper_bound: int) -> str:
    return f"int(pmod(xxhash64('{salt}', id), {upper_bound}))"


def _random_choice(salt: str, *options: str) -> str:
    return f"elt({_number(salt, len(options))} + 1, {', '.join(options)})"


def _text(salt: str, options: str) -> str:
    return f"{literal(options.split('|'))}[{_number(salt, options.count('|') + 1)}]"


def _random_string(alphabet: str, length: str) -> str:
    return f"left(regexp_replace(noise, '[^{alphabet}]', ''), {length})"


def _words(salt: str, count: int) -> str:
    return f"concat_ws(' ', {', '.join(_text(f'{salt}{i}', _COMMON_WORDS) for i in range(count))})"


_COMMON_WORDS = (
    "amber|bridge|candle|dragon|eagle|falcon|garden|harbour|island|jungle|kitten|lemon|monkey|nickel|orange|pepper"
    "|quiet|river|summer|tiger|under|violet|winter|yellow|zebra|the|of|and|with|slowly"
)
_HEX = f"left(digest, array(32, 40, 40, 64)[{_number('hex', 4)}])"
_BASE64 = _random_string("A-Za-z0-9+/", f"40 + {_number('n', 45)}")
_OPAQUE_TOKEN = _random_choice(
    "opaque",
    _HEX,
    _HEX,
    f"upper({_HEX})",
    _random_string("A-Za-z0-9", f"20 + {_number('n', 30)}"),
    _BASE64,
)
_PREFIXED_TOKEN = _random_choice(
    "prefixed",
    f"'AKIA' || {_random_string('A-Z0-9', '16')}",
    f"{_text('prefix', 'ghp_|sk_live_|xoxb-|glpat-|AIza')} || {_random_string('A-Za-z0-9', f'24 + {_number("n", 14)}')}",
)
_PASSWORD = f"{_random_string('A-Za-z0-9', f'8 + {_number("n", 8)}')} || {_text('mark', '!|#|%|')} || left(digest, 2)"
_WEAK_PASSWORD = f"rpad({_words('weak', 1)}, 6, 'er') || left(string({_number('n', 2000)}), 1 + {_number('cut', 4)})"
_PLACEHOLDER = _text(
    "placeholder",
    "YOUR_API_KEY_HERE|your-secret-token|changeme|xxxxxxxxxxxxxxxxxxxx|<insert-password>|example_token_value"
    "|process.env.SECRET|0000000000000000|REPLACE_WITH_REAL_KEY|dummyPassword123|settings.auth_token|********"
    "|Enter your password|This field is not set|The token is missing",
)
_IDENTIFIER = " || ".join(
    _text(
        f"part{i}",
        "Abstract|Request|Handler|Factory|User|Session|Manager|Stream|Widget|_v2|/src/|Utf8",
    )
    for i in range(4)
)
_DIGITS = f"left(regexp_replace(digest, '[a-f]', ''), 16 + {_number('digits', 2)} * {_number('n', 8)})"
_UUID = "regexp_replace(left(digest, 32), '(.{8})(.{4})(.{4})(.{4})', '$1-$2-$3-$4-')"
_LONG_WORD = f"left(replace({_words('long', 7)}, ' '), 16 + {_number('n', 10)})"

_SECRET_CONTEXT = _text(
    "lead",
    'token = "|TOKEN = "|api_key: \'|"client_secret": "|DB_PASSWORD=|Authorization: Bearer |access key is ',
)
_PASSWORD_CONTEXT = _text(
    "lead", 'password: |password = |passphrase = "|"password": "|PWD='
)
_URL_CONTEXT = _text(
    "lead", "https://api.invalid/v1?key=|/find?q=maps&api_key=|?access_token="
)
_BENIGN_CONTEXT = _text(
    "lead",
    'commit |sha256: "|checksum = "|"integrity": "|ETag: "|trace_id=|order |card |||',
)
_BENIGN_KEY_CONTEXT = _text(
    "lead",
    'public_key = "|"publicKey": "|PUB_KEY=|cache_key = "|cacheKey: |partition_key=|ssh-rsa ',
)
_EMBEDDED_DATA_CONTEXT = _text(
    "lead",
    '<img src="data:image/png;base64,|url(data:font/woff2;base64,|"thumbnail": "|image = "',
)

# Each template is (is_secret, prefix, value, suffix); the last three are SQL expressions.
_FINDING_TEMPLATES = (
    (True, _SECRET_CONTEXT, _OPAQUE_TOKEN, "' '"),
    (True, _SECRET_CONTEXT, _OPAQUE_TOKEN, "'\" '"),
    (
        True,
        _random_choice("any", _SECRET_CONTEXT, _PASSWORD_CONTEXT),
        _PASSWORD,
        "'\" '",
    ),
    (True, _PASSWORD_CONTEXT, _WEAK_PASSWORD, "' '"),
    (
        True,
        _PASSWORD_CONTEXT,
        _random_choice("phrase", *(_words("phrase", count) for count in (3, 4, 5))),
        "'\" '",
    ),
    (True, _random_choice("bare", _SECRET_CONTEXT, "''"), _PREFIXED_TOKEN, "' '"),
    (
        True,
        _URL_CONTEXT,
        _random_choice("key", _OPAQUE_TOKEN, _PREFIXED_TOKEN),
        "'&page=2 '",
    ),
    (True, "'postgres://app:'", _PASSWORD, "'@db.invalid '"),
    (False, _SECRET_CONTEXT, _PLACEHOLDER, "'\" '"),
    (
        False,
        _PASSWORD_CONTEXT,
        _random_choice(
            "word", _PLACEHOLDER, f"left({_LONG_WORD}, 6 + {_number('cut', 5)})"
        ),
        "' '",
    ),
    (
        False,
        _BENIGN_CONTEXT,
        _random_choice("digest", _HEX, _HEX, f"upper({_HEX})", _UUID),
        "' '",
    ),
    (False, _BENIGN_KEY_CONTEXT, _OPAQUE_TOKEN, "'\" '"),
    (
        False,
        _random_choice(
            "data",
            _EMBEDDED_DATA_CONTEXT,
            _text("lead", '"integrity": "|sha512 |hash='),
        ),
        _BASE64,
        "' '",
    ),
    (
        False,
        _random_choice("bare", _EMBEDDED_DATA_CONTEXT, "''"),
        f"repeat({_BASE64}, 3)",
        "' '",
    ),
    (False, _random_choice("bare", _BENIGN_CONTEXT, "''"), _DIGITS, "' '"),
    (
        False,
        _random_choice("bare", _SECRET_CONTEXT, "'class='", "''"),
        _IDENTIFIER,
        "' '",
    ),
    (False, "''", f"upper({_LONG_WORD})", "' '"),
    (
        False,
        _text("lead", 'name = "|?ref=|"title": "'),
        f"left({_LONG_WORD}, 8 + {_number('cut', 12)})",
        "'\" '",
    ),
)


def generate_labelled_findings(
    spark: SparkSession, n_findings: int = 6000
) -> DataFrame:
    """Generate findings labelled with ``is_secret``. Secrets are more likely than non-secrets to be in config files."""
    ids_df = spark.range(n_findings)
    seeds_df = ids_df.selectExpr(
        "id", "sha2(string(id), 512) AS digest", "base64(unhex(digest)) AS noise"
    )
    templates_expr = array(
        struct(
            {
                "is_secret": literal(is_secret),
                "lead": prefix,
                "value": value,
                "tail": suffix,
            }
        )
        for is_secret, prefix, value, suffix in _FINDING_TEMPLATES
    )
    typical_paths = _text("path", ".env|config/prod.yaml"), _text(
        "path", "tests/test_api.py|yarn.lock|docs/setup.md"
    )
    path_expr = _random_choice(
        "place",
        "''",
        "'notes.txt'",
        "'src/app.py'",
        *typical_paths,
        f"if(is_secret, {', '.join(typical_paths)})",
    )
    return seeds_df.selectExpr(
        "*",
        f"inline(array({templates_expr}[{_number('kind', len(_FINDING_TEMPLATES))}]))",
    ).selectExpr(
        f"{path_expr} AS path",
        f"right({_words('before', 6)} || ' ' || lead, {CONTEXT_CHARS}) AS before",
        "value",
        f"tail || {_words('after', 4)} AS after",
        "is_secret",
    )
