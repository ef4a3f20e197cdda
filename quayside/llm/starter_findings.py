"""Synthetic labelled findings for training the secret scanner until a team has triaged its own.

Findings are generated from common credential formats and typical false positives. Every value is
derived from a hash of its row number; none is a real credential.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    base64,
    col,
    concat,
    concat_ws,
    get,
    initcap,
    left,
    lit,
    pmod,
    regexp_replace,
    sha2,
    split,
    struct,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
)

from quayside.llm.secret_features import DICTIONARY
from quayside.storage.scratch import store

_SECRET_NAMES = """
    password passwd pwd DB_PASSWORD secret client_secret token TOKEN access_token api_key apiKey
    secret_key credentials auth
""".split()
_NON_SECRET_NAMES = """
    commit revision sha256 md5 hash digest checksum etag uuid id request_id build cache_key
    public_key
""".split()
# Credential name suffixes: variants still name a secret, while attributes name its metadata.
_VARIANTS = "_prod _PROD _base _value _2 Staging .old".split()
_ATTRIBUTES = "_name _type _FILE _path _id Name .length".split()
_PLAIN_NAMES = "name title file host date note status author city total".split()
_ASSIGNMENTS = ("=", " = ", ": ", '="', ' = "', '": "', " = '", "' => '")
_PLACEHOLDERS = """
    changeme your_api_key_here YOUR_TOKEN <password> ${SECRET} {{token}} xxxxxxxxxxxx ********
    REDACTED os.environ[ getenv( example123 undefined required 00000000 settings.secret_key
""".split()
_LITERALS = "None null nil true false yes no on off str int { [ [] {} | - * $1".split()
_PROSE = (
    "",
    "and then they went on to the ",
    "as it was written down.\n",
    "please see ",
    "keep the token safe and call ",
    "for example, in this version ",
)
_ANY_PATHS = ("", "", "", "web", "src/app/main.py", "notes.txt")
_CONFIG_PATHS = (".env", "config/settings.py", "deploy/values.yaml")
_SAMPLE_PATHS = ("tests/test_login.py", "docs/setup.md", "examples/client.js")


class _RandomColumns:
    """Generates pseudorandom columns determined only by the seed and the row's ``id``."""

    def __init__(self, seed: int) -> None:
        self._seed, self._throws = seed, count()

    def _throw(self) -> Column:
        return xxhash64("id", lit(self._seed), lit(next(self._throws)))

    def number(self, min_value: int, max_value: int) -> Column:
        return (min_value + pmod(self._throw(), max_value - min_value + 1)).cast("int")

    def pick(self, choices: Sequence[str | Column]) -> Column:
        if all(isinstance(choice, str) for choice in choices):
            options = split(lit("\t".join(choices)), "\t")
        else:
            options = array(*map(lit, choices))
        return get(options, self.number(0, len(choices) - 1))

    def hex(self, min_len: int, max_len: int) -> Column:
        return left(
            sha2(self._throw().cast("string"), 512), self.number(min_len, max_len)
        )

    def characters(self, allowed: str, min_len: int, max_len: int) -> Column:
        """Generate a random string of Base64 characters matching the regex class ``allowed``."""
        encoded = base64(unhex(concat(self.hex(128, 128), self.hex(128, 128))))
        return left(
            regexp_replace(encoded, f"[^{allowed}]", ""), self.number(min_len, max_len)
        )


def _concat_parts(*parts: str | Column) -> Column:
    return concat(*map(lit, parts))


def generate_synthetic_findings(
    spark: SparkSession, n_findings: int = 6000, seed: int = 0
) -> DataFrame:
    """Return findings with ``value``, ``before``, ``after``, ``path`` and ``is_secret``."""
    rng = _RandomColumns(seed)
    alphanumeric = "A-Za-z0-9"
    word = rng.pick(DICTIONARY)
    other_word = rng.pick(DICTIONARY)
    number = rng.number(1, 2030)
    uuid = concat_ws("-", *(rng.hex(width, width) for width in (8, 4, 4, 4, 12)))
    values = {
        "random": (
            rng.hex(12, 64),
            rng.hex(64, 128),
            upper(rng.hex(12, 64)),
            rng.characters("0-9ab", 12, 32),
            rng.characters(alphanumeric, 12, 48),
            rng.characters(f"{alphanumeric}+/", 20, 64),
            uuid,
        ),
        "chosen": (
            rng.characters(alphanumeric, 8, 14),
            rng.characters("A-Za-z", 10, 20),
            translate(rng.characters(alphanumeric, 12, 50), "AEIOU", "&=(#!"),
            _concat_parts(
                rng.characters("A-Za-z", 3, 7), rng.pick("!@#%*"), rng.hex(4, 8)
            ),
            _concat_parts(
                initcap(rng.characters("a-z", 5, 9)), number, rng.pick(("", "!", "#"))
            ),
        ),
        "issued": (
            _concat_parts(rng.pick(("AKIA", "ASIA")), rng.characters("A-Z0-9", 16, 16)),
            _concat_parts("AKIA", rng.characters("A-Z", 16, 16)),
            _concat_parts(
                rng.pick(("ghp_", "glpat-", "AIza")),
                rng.characters(alphanumeric, 20, 36),
            ),
            _concat_parts("xoxb-", rng.characters("0-9", 11, 13), "-", rng.hex(24, 32)),
            _concat_parts(
                "eyJ", rng.characters(alphanumeric, 40, 90), ".", rng.hex(40, 60)
            ),
            _concat_parts(
                "-----BEGIN PRIVATE KEY-----\n", rng.characters(alphanumeric, 64, 160)
            ),
        ),
        "ordinary": (
            rng.characters("0-9", 8, 19),
            concat_ws(".", *(rng.number(0, 255) for _ in range(4))),
            _concat_parts(rng.number(100, 999), "-", rng.number(1000, 9999)),
            _concat_parts(number, "-", rng.number(10, 12), "-", rng.number(10, 28)),
            _concat_parts(
                word,
                rng.number(1, 99),
                ".",
                other_word,
                rng.pick((".com", ".org", ".txt")),
            ),
            _concat_parts(
                word, rng.pick(("_", "-", "/", "")), initcap(other_word), number
            ),
            _concat_parts(
                rng.characters("a-z", 4, 20),
                rng.pick((".", "_", "")),
                rng.number(1, 99),
            ),
            _concat_parts(
                rng.characters("A-Z", 4, 20),
                rng.pick((".", "-", "")),
                rng.number(1, 99),
            ),
            initcap(rng.characters("a-z", 6, 14)),
        ),
        "placeholder": (
            rng.pick(_PLACEHOLDERS),
            _concat_parts(word, rng.pick("_-."), other_word),
        ),
        "weak": (_concat_parts(word, number),),
        "short": (
            _concat_parts(
                rng.characters("A-Z", 1, 1),
                rng.number(0, 9),
                rng.characters("a-z", 1, 3),
            ),
            _concat_parts(
                rng.characters("A-Za-z", 2, 3), rng.number(0, 9), rng.pick("!#xQ")
            ),
        ),
        "literal": (
            rng.pick(_LITERALS),
            rng.characters("a-z", 1, 5),
            _concat_parts(rng.number(0, 99)),
        ),
        "word": (
            word,
            rng.characters("a-z", 1, 14),
            initcap(rng.characters("a-z", 2, 14)),
            _concat_parts(rng.characters("A-Z", 2, 6), rng.pick(("", "2", "5", "256"))),
            _concat_parts(initcap(word), initcap(rng.characters("a-z", 4, 8))),
            _concat_parts(
                initcap(rng.characters("a-z", 4, 8)), rng.characters("A-Z", 2, 3)
            ),
            _concat_parts(number),
        ),
    }
    contexts = {
        "secret_name": (
            _concat_parts(rng.pick(_SECRET_NAMES), rng.pick(_ASSIGNMENTS)),
            _concat_parts(
                rng.pick(_SECRET_NAMES), rng.pick((*_ASSIGNMENTS, " is ", " "))
            ),
            _concat_parts(*map(rng.pick, (_SECRET_NAMES, _VARIANTS, _ASSIGNMENTS))),
        ),
        "login": (
            _concat_parts("Authorization: ", rng.pick(("Bearer ", "Basic "))),
            "postgres://app:",
            "curl -u app:",
        ),
        "sentence": (
            _concat_parts(
                rng.pick((*_SECRET_NAMES, "key", "basic", "bearer")),
                rng.pick((" ", " is ")),
            ),
        ),
        "attribute": (
            _concat_parts(*map(rng.pick, (_SECRET_NAMES, _ATTRIBUTES, _ASSIGNMENTS))),
        ),
        "harmless_name": (
            _concat_parts(rng.pick(_NON_SECRET_NAMES), rng.pick((*_ASSIGNMENTS, " "))),
        ),
        "plain": ("", _concat_parts(rng.pick(_PLAIN_NAMES), rng.pick(_ASSIGNMENTS))),
    }
    paths = {
        "anywhere": _ANY_PATHS + _CONFIG_PATHS + _SAMPLE_PATHS,
        "config": _CONFIG_PATHS,
        "samples": _SAMPLE_PATHS,
    }
    # Each case is (value type, preceding context, path type, is_secret).
    cases = (
        ("random", "secret_name", "anywhere", True),
        ("random", "login", "anywhere", True),
        ("chosen", "secret_name", "anywhere", True),
        ("chosen", "login", "anywhere", True),
        ("issued", "secret_name", "anywhere", True),
        ("issued", "harmless_name", "anywhere", True),
        ("issued", "plain", "anywhere", True),
        ("weak", "secret_name", "config", True),
        ("weak", "secret_name", "samples", False),
        ("short", "secret_name", "anywhere", True),
        ("chosen", "sentence", "anywhere", True),
        ("word", "sentence", "anywhere", False),
        ("literal", "secret_name", "anywhere", False),
        ("placeholder", "secret_name", "anywhere", False),
        ("placeholder", "login", "anywhere", False),
        ("random", "harmless_name", "anywhere", False),
        ("random", "plain", "anywhere", False),
        ("ordinary", "harmless_name", "anywhere", False),
        ("ordinary", "attribute", "anywhere", False),
        ("ordinary", "plain", "anywhere", False),
    )
    samples = spark.range(n_findings, numPartitions=1).withColumns(
        {
            name: rng.pick(choices)
            for name, choices in (values | contexts | paths).items()
        }
    )
    case_schema = (
        "struct<value: string, context: string, path: string, is_secret: boolean>"
    )
    case = rng.pick(
        [struct(*columns, lit(label)).cast(case_schema) for *columns, label in cases]
    )
    prose = _concat_parts(" ", rng.pick(_PROSE))
    findings = samples.select("id", case.alias("case")).select(
        "case.value",
        _concat_parts(rng.pick(_PROSE), col("case.context")).alias("before"),
        when(col("case.context").contains("://"), "@db/main")
        .otherwise(prose)
        .alias("after"),
        "case.path",
        "case.is_secret",
    )
    # Materialize so that Spark does not inline these expressions into every downstream filter.
    return store(findings).rows
