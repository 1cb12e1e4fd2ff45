"""Detect secrets in text, along with the other parts of the credentials they belong to.

Base matches are high-confidence and reported on their own. Weak candidates, such as a user name, short password or
host, are reported only if a counterpart is nearby in the same scope: a secret for an identifier or endpoint, and
either of those for a secret. Blank lines and ``[section]`` headers end a scope. Overlapping parts match the same
characters and do not count as counterparts, except for the user and password within a URL.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwarden.llm.spans import (
    Pattern,
    find_matches,
    collect_spans,
    sql_literal,
    with_positions,
)

_HAS_ASSIGNMENT = "(contains(text, '=') OR contains(text, ':'))"
_HAS_URL = "contains(text, '://')"
_ASSIGNMENT_OPERATOR = r"""["']?\x20*+[:=]\x20*+["']?"""
_VALUE = r"""[^\s"',;<>{}$][^\s"',;<>]"""
_SCOPE_END = "scope_end"

_BASE_PATTERNS = {
    "assign": Pattern(
        rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT_OPERATOR}([A-Za-z0-9+/_.=-]+)",
        _HAS_ASSIGNMENT,
    ),
    "access": Pattern(r"AKIA[A-Z0-9]+", "contains(text, 'AKIA')"),
    "hex": Pattern(r"[0-9a-f]{16,}"),
}
_WEAK_PATTERNS = {
    "account": Pattern(
        rf"(?i)(?<![a-z])(?:user(?:[_ ]?(?:name|id))?|login|uid|(?:client|key|app|account)_?s?id){_ASSIGNMENT_OPERATOR}{_VALUE}+",
        _HAS_ASSIGNMENT,
    ),
    "password": Pattern(
        rf"(?i)(?<![a-z])(?:pass(?:word|wd|phrase)?|pwd|secret|token|(?:api|access|secret|account)_?key)"
        rf"{_ASSIGNMENT_OPERATOR}{_VALUE}{{3,}}",
        _HAS_ASSIGNMENT,
    ),
    "key": Pattern(r"[A-Za-z0-9+/_-]{32,}={0,2}"),
    "userinfo": Pattern(r"(?<=://)[^\s/:@]++:[^\s/@]++(?=@)", _HAS_URL),
    "url": Pattern(
        r"(?<![a-z0-9+])[a-z][a-z0-9+]++://(?:[^\s/@]++@)?[A-Za-z0-9.-]*[A-Za-z0-9](?::[0-9]++)?",
        _HAS_URL,
    ),
    "host": Pattern(
        rf"(?i)(?<![a-z])(?:host(?:name)?|server|endpoint){_ASSIGNMENT_OPERATOR}[a-z0-9.-]++(?!:/)",
        _HAS_ASSIGNMENT,
    ),
}
_SCOPE_PATTERN = Pattern(r"\n[\x20\t\r]*+(?=\n|\[[\w .-]++\])")

BASE_KINDS = tuple(_BASE_PATTERNS)
KINDS = (*_BASE_PATTERNS, *_WEAK_PATTERNS)

_IS_BASE = f"""CASE kind
    WHEN 'assign' THEN length(regexp_extract(value, {sql_literal(_BASE_PATTERNS["assign"].regex)}, 2)) >= 12
    WHEN 'access' THEN length(value) >= 18
    ELSE kind <=> 'hex' END"""
_CHAR_FREQUENCIES = "transform(array_distinct(split(value, '')), sign -> 1 - length(replace(value, sign)) / length(value))"
_SHANNON_ENTROPY = (
    f"aggregate({_CHAR_FREQUENCIES}, 0D, (bits, share) -> bits - share * log2(share))"
)
# A generated key has mixed character classes, high entropy and few word separators, and is not a URL host or path.
_LOOKS_GENERATED = rf"""(value RLIKE '[a-z]' AND value RLIKE '[A-Z]' AND value RLIKE '[0-9]'
    AND 8 * regexp_count(value, '[/_-]') < length(value)
    AND NOT concat(before, left(value, 2)) RLIKE r'://[^\s?#]*\z'
    AND {_SHANNON_ENTROPY} >= 4)"""
_ROLE = f"""CASE
    WHEN kind IN ('assign', 'access') AND NOT {_IS_BASE} THEN NULL
    WHEN kind = 'key' AND NOT {_LOOKS_GENERATED} THEN NULL
    WHEN kind IN ('access', 'account') THEN 'identifier'
    WHEN kind IN ('assign', 'hex', 'password', 'key', 'userinfo') THEN 'secret'
    WHEN kind IN ('url', 'host') THEN 'endpoint' END"""


def find_credentials(docs: DataFrame, max_distance: int = 256) -> DataFrame:
    """Return ``doc_id`` and ``spans`` for every row, linking parts at most ``max_distance`` characters apart.

    Each span has ``start``, ``end``, ``kind``, ``is_base``, ``role`` and ``linked_to``, the start of the nearest
    counterpart (the earlier one on a tie). Texts are scanned in full regardless of length; null and empty texts have
    no spans. Duplicate rows and rows with a null ``doc_id`` each produce an output row. Other columns are ignored,
    and empty input returns no rows.
    """
    patterns = {**_BASE_PATTERNS, **_WEAK_PATTERNS, _SCOPE_END: _SCOPE_PATTERN}
    matches = with_positions(
        find_matches(docs, patterns, {"is_base": _IS_BASE, "role": _ROLE})
    )
    scope_expr = f"count_if(kind = '{_SCOPE_END}') OVER (PARTITION BY row_no ORDER BY start) AS scope"
    parts = matches.selectExpr("*", scope_expr).where("role IS NOT NULL")
    linked = matches.join(
        _join_nearest_counterparts(parts, max_distance),
        ["row_no", "kind", "start"],
        "left",
    )
    return collect_spans(
        linked.withColumn("is_accepted", F.col("linked_to").isNotNull()),
        ["role", "linked_to"],
    )


def _join_nearest_counterparts(parts: DataFrame, max_distance: int) -> DataFrame:
    """Find nearest counterparts with a binned range join, so only nearby parts are compared even in a large scope."""

    def explode_bins(margin: int) -> DataFrame:
        first_bin = f"greatest(start - {margin:d}, 0) DIV {max_distance + 1:d}"
        last_bin = f"(`end` + {margin:d}) DIV {max_distance + 1:d}"
        return parts.selectExpr(
            "*",
            "role = 'secret' AS is_secret",
            f"explode(sequence({first_bin}, {last_bin})) AS stretch",
        )

    join_keys = ["row_no", "scope", "stretch"]
    counterparts = explode_bins(0).selectExpr(
        *join_keys,
        "NOT is_secret AS is_secret",
        "start AS other",
        "`end` AS other_end",
        "kind AS other_kind",
    )
    return (
        explode_bins(max_distance)
        .join(counterparts, [*join_keys, "is_secret"])
        .where(
            "other >= `end` OR start >= other_end OR 'userinfo' IN (kind, other_kind)"
        )
        .selectExpr("*", "greatest(other - `end`, start - other_end, 0) AS distance")
        .where(F.col("distance") <= max_distance)
        .groupBy("row_no", "kind", "start")
        .agg(F.expr("min_by(other, struct(distance, other)) AS linked_to"))
    )
