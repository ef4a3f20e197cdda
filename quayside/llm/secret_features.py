"""Regex patterns for candidate secrets, and features for the random forest that classifies them."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat_ws,
    greatest,
    left,
    lit,
    lower,
    regexp_count,
    regexp_replace,
    right,
)

# Credential prefixes used by well-known issuers.
_ISSUER_PREFIXES = (
    r"A[KS]IA[A-Z0-9]{16}|gh[oprsu]_|github_pat_|glpat-|xox[abps]-|[rs]k_live_|AIza|eyJ"
    r"|(?:sk-|hf_|npm_|pypi-|SG\.)[\w.-]{30}"
)
_KEY_LABEL = "[A-Z ]{0,24}PRIVATE KEY(?: BLOCK)?-----"
# Base64 padding, as opposed to an assignment operator.
_PADDING = r"""(?:==?(?!["']?[\w=]))?"""
_ASSIGNMENT = r"(?:[=:]|=>)[ \t]{0,8}"

# A complete or truncated PEM private key.
_PRIVATE_KEY = (
    rf"-----BEGIN {_KEY_LABEL}(?:[^-]*+(?:-(?!----)[^-]*+)*+-----END {_KEY_LABEL}"
    r"|(?:(?:\r?\n|\\n)++[A-Za-z0-9+/=]{16,}+)++)"
)
# A URL password, up to the last "@" before the host. A port followed by a path does not match.
_URL_PASSWORD = (
    r"""(?<=:)(?<=://[^\s/:]{0,64}:)(?!\d{2,5}/)[^\s:@"']++[^\s:/"',;]*(?=@\w)"""
)
# A quoted value after a credential keyword, including any special characters.
_QUOTED_VALUE = (
    rf"""(?<=["'`])(?=[^\s"'`\\]{{6}})(?<={_ASSIGNMENT}.)"""
    r"""(?<=(?i:key|secret|token|pass|passwd|password)\W{2,20})[^\s"'`\\]++(?=\\?["'`])"""
)
_NAMES = """
    password passwd passphrase pass pwd secret token credential credentials auth key bearer basic
""".split()
_NAME = f"(?i:{'|'.join(_NAMES)})"
_NAME_ENDING = f"(?i:{'|'.join(name[-3:] for name in _NAMES)}| is)"
_PARAMETER = r"[A-Za-z_-][A-Za-z_.-]{0,63}+\d{0,2}+"
# A token of any length, excluding trailing punctuation. It continues past "&", "," and ";" unless
# another parameter or credential starts there. URL components can match, but whole URLs cannot.
_WHOLE_TOKEN = (
    rf"(?![=:>]|(?:[\w+]{{1,32}}+:)?//|{_NAME}[=:])"
    rf"(?:(?:(?![&,;]{_PARAMETER}[=:]|;{_PARAMETER} {_PARAMETER}=|[&,;:](?:{_ISSUER_PREFIXES}))"
    r"""[&,;.:)])*+[^\s"'`\\&,;.:)]++)++"""
)
# Any token assigned to a credential name, or passed after the username in -u or --user.
_NAMED_VALUE = (
    rf"""(?<={_ASSIGNMENT}["'`]?)"""
    rf"(?:(?<={_NAME}(?:[_.A-Z0-9-][\w.-]{{0,23}}| is)?\W{{1,20}})"
    rf"|(?<=(?:-u|--user) [^\s:]{{1,64}}:)){_WHOLE_TOKEN}"
)
# Any token after a credential keyword in a header or sentence, unless it starts an assignment.
_ANNOUNCED_VALUE = (
    rf"""(?:(?<={_NAME_ENDING}[ \t])|(?<=[ \t][ \t"'`]))(?=\S)"""
    rf"""(?<={_NAME}(?i: is)?[ \t]{{1,8}}["'`]?)(?!(?i:is):?\s)"""
    rf"""(?!{_PARAMETER}(?::|=["'`]?[^\s"'`=,;])|\S{{0,64}}?{_NAME}[=:]){_WHOLE_TOKEN}"""
)
# A value assigned to any other name.
_ASSIGNED_VALUE = rf"""(?<={_ASSIGNMENT}["'`]?)(?!//)[^\s"'`\\=:&,;]{{5,}}[^\s"'`\\=:&,;.)]{_PADDING}"""
# Any long token with a digit or an issuer prefix.
_LONG_TOKEN = (
    rf"(?<![+/.~-])(?=[\w+/.~-]{{8}})(?=[A-Za-z_+/.~-]*+\d|{_ISSUER_PREFIXES})"
    rf"[\w+/.~-]{{7,}}[\w+/~-]{_PADDING}"
)
# Deliberately broad for high recall. Each branch scans from one boundary to the next, so matching
# takes linear time on any input. Short lookbehinds avoid running the long ones on plain prose.
CANDIDATE = (
    rf"{_PRIVATE_KEY}|(?<!\w)"
    rf"(?:(?<![\w.,]\s)(?:{_URL_PASSWORD}|{_QUOTED_VALUE}|{_NAMED_VALUE}|{_ASSIGNED_VALUE})"
    rf"|{_ANNOUNCED_VALUE}|{_LONG_TOKEN})"
)
CONTEXT_CHARACTERS = 48

# Words that are common in prose, code and placeholders but rare in random keys.
DICTIONARY = tuple("""
    access account action admin and api app application auth backup base bucket buffer build cache
    change class client cloud code config connect content context convert count create data date
    debug decode default delete demo dev document dummy encode enter env environ error event example
    fake false field file filter for format from function get goes group handler hash header here
    host http image index info input insert item json key length level lib line list load local log
    login main manager message method mode model module name new node none not null number object
    option order output package page parse pass password path placeholder port private process prod
    project public query read redacted release remove replace report request required response
    result sample secret server service session set setting size source src status store stream
    string system table temp test text the this time todo token true type undefined unknown update
    url user util value version view window with word write xxx your
    """.split())

# Keywords that indicate a credential, and keywords that indicate a similar-looking non-secret.
# The shortest must be at the start of a word to avoid matching "monkey" and "compass".
_SECRET_WORDS = (
    "pass(?:word|wd|phrase)|pwd|secret|token|credentials?|bearer|basic"
    "|(?<![a-z])(?:pass|auth|(?:api|app|access|secret|private)?key)"
)
_NON_SECRET_WORDS = (
    r"commit|revision|sha\d*|md5|hash|digest|checksum|etag|uuid|(?<![a-z])id|version|build"
    "|example|sample|(?:public|primary|foreign|cache|sort)[ _-]?key"
    "|(?<=[_.-])(?:name|type|file|path|url|length|count|expiry|algorithm|ref)"
)
# An ordinary word, or a name such as "JavaScript" or "HTML5".
_PLAIN_WORD = r"\p{Lu}?[\p{Ll}-]++|(?:\p{Lu}\p{Ll}{3,}+){0,4}+(?:\p{Lu}{1,9}+\d{0,3}+)?"
# Path components where credentials are usually fake (samples) or usually real (configuration).
_SAMPLE_PATHS = "tests?|spec|fixtures?|mocks?|examples?|samples?|docs?|readme|lock"
_CONFIG_PATHS = (
    "env|conf|config|settings|secrets?|credentials?|deploy|prod|production|ini|ya?ml"
)


def features(
    value: Column,
    before: Column,
    after: Column,
    path: Column,
    dictionary: Iterable[str],
) -> Column:
    """Build a numeric feature array from a candidate, its surrounding context and its path.

    A null context or path is treated as empty. Names like ``apiKey`` are split into two words.
    """
    before = right(coalesce(before, lit("")), lit(CONTEXT_CHARACTERS))
    before = lower(regexp_replace(before, "(?<=[a-z])(?=[A-Z])", "_"))
    after = lower(left(coalesce(after, lit("")), lit(CONTEXT_CHARACTERS)))
    path = lower(coalesce(path, lit("")))
    context = concat_ws(" ", before, after)
    dictionary_pattern = (
        "|".join(map(re.escape, sorted(dictionary, key=len, reverse=True))) or "(?!)"
    )
    length = greatest(F.length(value), lit(1))
    is_url_password = before.rlike(r"://[^\s/:]*:\z") & after.startswith("@")

    def count_matches(text: Column, pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    def match_ratio(text: Column, pattern: str) -> Column:
        return 1 - F.length(regexp_replace(text, pattern, "")) / length

    feature_columns = {
        "length": length,
        "transitions": (count_matches(value, "[a-z]+|[A-Z]+|[0-9]+|[^a-zA-Z0-9]+") - 1)
        / length,
        "repeats": match_ratio(value, r"(.)(?=\1)"),
        "digits": match_ratio(value, "[0-9]+"),
        "letters": match_ratio(value, "[a-zA-Z]+"),
        "plain_word": value.rlike(rf"^\W?(?:{_PLAIN_WORD})\W?\z"),
        "separators": match_ratio(value, "[-_./]+"),
        "dictionary_coverage": match_ratio(lower(value), dictionary_pattern),
        "issuer_prefix": value.rlike(f"^(?:{_ISSUER_PREFIXES}|-----BEGIN )"),
        "variable": value.rlike(r"^(?:[$<{%]|[A-Za-z_.]+[(\[])"),
        "sample_path": path.rlike(f"(?<![a-z])(?:{_SAMPLE_PATHS})(?![a-z])"),
        "config_path": path.rlike(f"(?<![a-z])(?:{_CONFIG_PATHS})(?![a-z])"),
        "assigned": before.rlike(rf"""{_ASSIGNMENT}\\?["'`]?\z"""),
        "login": is_url_password | before.rlike(r"(?:-u|--user) [^\s:]+:\z"),
        "named_secret": before.rlike(rf"(?:{_SECRET_WORDS})(?:[_.-][\w.-]*| is)?\W*\z"),
        "named_harmless": before.rlike(rf"(?:{_NON_SECRET_WORDS})(?: is)?\W*\z"),
        "secret_words": count_matches(context, f"(?:{_SECRET_WORDS})(?![a-z])"),
        "harmless_words": count_matches(context, f"(?:{_NON_SECRET_WORDS})(?![a-z])"),
    }
    return array(*(feature.cast("double") for feature in feature_columns.values()))
