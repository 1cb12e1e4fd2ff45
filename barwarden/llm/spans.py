"""Extract regex matches and their offsets using only Spark SQL."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwarden.llm.corpus import select_id_and_text
from barwarden.storage.workspace import materialise

_CONTEXT_CHARS = 48


@dataclass(frozen=True)
class Pattern:
    """A Java regex with no zero-length matches, and a cheap prefilter on ``text`` that every matching text passes."""

    regex: str
    needs: str = "true"


def sql_literal(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def find_matches(
    docs: DataFrame, patterns: Mapping[str, Pattern], derived_columns: Mapping[str, str]
) -> DataFrame:
    """Return a row per leftmost non-overlapping match of each pattern ``kind``, or a null-kind row if a text has none.

    ``row_no`` uniquely identifies each row of ``docs``. ``derived_columns`` maps column names to SQL expressions over
    ``kind``, the matched ``value`` and the context ``before`` and ``after`` it, which stops at adjacent matches of the
    same kind. These columns are materialised instead of the text, so no sensitive data is left in the shared folder.
    """
    prefilters = list(dict.fromkeys(pattern.needs for pattern in patterns.values()))
    value_exprs, gap_exprs, match_exprs = [], [], []
    for n, (kind, pattern) in enumerate(patterns.items()):
        regex = sql_literal(pattern.regex)
        prefilter_col = f"meets_{prefilters.index(pattern.needs)}"
        value_exprs.append(
            f"IF({prefilter_col}, regexp_extract_all(text, {regex}, 0), array()) AS values_{n}"
        )
        gap_exprs.append(
            f"IF(size(values_{n}) > 0, split(text, {regex}, -1), array()) AS gaps_{n}"
        )
        match_exprs.append(
            f"transform(values_{n}, (value, i) -> named_struct("
            f"'kind', {sql_literal(kind)}, 'ordinal', i, 'gap', length(gaps_{n}[i]), 'value', value, "
            f"'before', right(gaps_{n}[i], {_CONTEXT_CHARS}), 'after', left(gaps_{n}[i + 1], {_CONTEXT_CHARS})))"
        )
    matches = (
        select_id_and_text(docs)
        .selectExpr("*", "monotonically_increasing_id() AS row_no")
        .selectExpr(
            "*",
            *(f"{prefilter} AS meets_{n}" for n, prefilter in enumerate(prefilters)),
        )
        .selectExpr("*", *value_exprs)
        .selectExpr("*", *gap_exprs)
        .selectExpr(
            "row_no", "doc_id", f"inline_outer(concat({', '.join(match_exprs)}))"
        )
        .selectExpr(
            "*",
            "length(value) AS width",
            *(f"{expr} AS {name}" for name, expr in derived_columns.items()),
        )
    )
    return materialise(matches.drop("value", "before", "after"), "matches")


def with_positions(matches: DataFrame) -> DataFrame:
    """Add zero-based ``start`` and exclusive ``end`` code point offsets to the unfiltered ``find_matches`` output."""
    end_expr = "sum(gap + width) OVER (PARTITION BY row_no, kind ORDER BY ordinal ROWS UNBOUNDED PRECEDING)"
    return (
        matches.repartition("row_no")
        .selectExpr("*", f"{end_expr} AS `end`")
        .selectExpr("*", "`end` - width AS start")
    )


def collect_spans(matches: DataFrame, extra_fields: Sequence[str]) -> DataFrame:
    """Aggregate classified matches by ``row_no``, returning ``doc_id`` and the ``spans`` sorted by position.

    A match is included if ``is_base`` is true, or if ``is_accepted`` is true and no base match contains it.
    """
    window_spec = (
        "PARTITION BY row_no ORDER BY start, is_base DESC ROWS UNBOUNDED PRECEDING"
    )
    is_covered = (
        f"coalesce(max(IF(is_base, `end`, NULL)) OVER ({window_spec}) >= `end`, false)"
    )
    span_struct = f"struct(start, `end`, kind, is_base, {', '.join(extra_fields)})"
    spans_expr = f"sort_array(collect_list({span_struct}) FILTER (WHERE is_base OR is_accepted AND NOT is_covered)) AS spans"
    flagged_matches = matches.selectExpr("*", f"{is_covered} AS is_covered")
    return (
        flagged_matches.groupBy("row_no", "doc_id")
        .agg(F.expr(spans_expr))
        .drop("row_no")
    )


def spans_as_text(spans: Column, kinds: Sequence[str], by_kind: bool) -> Column:
    """Format spans as comma-separated ``kind:start:end``.

    Sort by start and then by position in ``kinds``, or by kind first if ``by_kind`` is true.
    """

    def to_sortable_struct(span: Column) -> Column:
        sort_keys = [span["start"], F.array_position(F.lit(list(kinds)), span["kind"])]
        text = F.concat_ws(":", span["kind"], span["start"], span["end"])
        return F.struct(
            *(reversed(sort_keys) if by_kind else sort_keys), text.alias("text")
        )

    return F.array_join(
        F.sort_array(F.transform(spans, to_sortable_struct))["text"], ","
    )
