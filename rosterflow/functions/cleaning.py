"""General cleaning expressions: null-safe predicates, recodes, bins and routes.

Every helper returns a Spark ``Column`` (or a pair of them) built from
built-in functions, so it stays inside whole-stage code generation.  The
``*_df`` forms apply the same rule to a DataFrame column and add the result
under a new name.

Survey data keeps three kinds of missing apart: out of scope, real
non-response and implausible values.  SQL predicates are three-valued, so a
test on a NULL value yields NULL; helpers that feed a flag or a negation wrap
the predicate with :func:`truthy` first, so that "missing" never turns into
"true" by accident.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def truthy(pred: Column) -> Column:
    """A predicate that is false, never NULL, when its inputs are missing."""
    return F.coalesce(pred, F.lit(False))


def flag(pred: Column) -> Column:
    """0/1 integer flag that is never NULL."""
    return truthy(pred).cast("int")


def differs(c, value) -> Column:
    """``c != value`` that is true when ``c`` is missing."""
    return ~col(c).eqNullSafe(F.lit(value))


def nan_to_null(c) -> Column:
    """Floating NaN becomes NULL; every other value is kept."""
    return F.nanvl(col(c), F.lit(None).cast("double"))


def composite_key(*parts) -> Column:
    """Whole-number key parts joined with '_' (``12_3``); NULL if any part is NULL."""
    pieces = []
    for i, p in enumerate(parts):
        if i:
            pieces.append(F.lit("_"))
        pieces.append(col(p).cast("long").cast("string"))
    return F.concat(*pieces)


def null_sentinels(c, codes: Iterable) -> Column:
    """"Don't know" codes become NULL."""
    return F.when(~col(c).isin(list(codes)), col(c))


def out_of_range(c, lo=None, hi=None) -> Column:
    """True when ``c`` lies strictly outside [lo, hi]; false when ``c`` is NULL."""
    tests = []
    if lo is not None:
        tests.append(col(c) < F.lit(lo))
    if hi is not None:
        tests.append(col(c) > F.lit(hi))
    if not tests:
        return F.lit(False)
    pred = tests[0]
    for t in tests[1:]:
        pred = pred | t
    return truthy(pred)


def neutralize_outliers(c, lo=None, hi=None) -> tuple[Column, Column]:
    """(value, flag): a value outside the bounds becomes NULL and raises the flag."""
    bad = out_of_range(c, lo, hi)
    return F.when(~bad, col(c)), bad.cast("int")


def flag_mismatch(a, b, tolerance: float = 0) -> Column:
    """1 when both values exist and differ by more than ``tolerance``; else 0."""
    return flag(F.abs(col(a) - col(b)) > F.lit(tolerance))


def recode(c, mapping: Mapping) -> Column:
    """Many-to-one code map: ``{new_code: [old codes]}``; unmapped codes give NULL."""
    expr = None
    for new, olds in mapping.items():
        olds = list(olds) if isinstance(olds, (list, tuple, set, range)) else [olds]
        cond = col(c).isin(olds)
        expr = F.when(cond, F.lit(new)) if expr is None else expr.when(cond, F.lit(new))
    return expr


def bin_numeric(c, edges: Iterable) -> Column:
    """Left-closed classes numbered from 1: class k holds edges[k-1] <= c < edges[k]."""
    edges = list(edges)
    expr = None
    for k in range(len(edges), 0, -1):
        cond = col(c) >= F.lit(edges[k - 1])
        expr = F.when(cond, F.lit(k)) if expr is None else expr.when(cond, F.lit(k))
    return expr


def code_missing(c, in_scope: Column, na_code, missing_code) -> tuple[Column, Column]:
    """(value, flag) for a question asked only of a sub-population.

    Out of scope gives ``na_code`` even over an answer; in scope with no
    answer gives ``missing_code`` and raises the flag; unknown scope (NULL)
    leaves the value alone.
    """
    value = (
        F.when(in_scope == F.lit(False), F.lit(na_code))
        .when(truthy(in_scope) & col(c).isNull(), F.lit(missing_code))
        .otherwise(col(c))
    )
    return value, flag(in_scope & col(c).isNull())


def route_value(selector, branches: Mapping) -> Column:
    """Questionnaire skip pattern: the selector's code picks the source expression."""
    expr = None
    for code, source in branches.items():
        cond = col(selector) == F.lit(code)
        expr = F.when(cond, col(source)) if expr is None else expr.when(cond, col(source))
    return expr


def _sql_literal(v) -> str:
    if isinstance(v, bool):
        return "TRUE" if v else "FALSE"
    if isinstance(v, int):
        return str(v)
    if isinstance(v, float):
        return f"CAST({v!r} AS DOUBLE)"
    return "'" + str(v).replace("'", "''") + "'"


def lookup(c, table: Mapping) -> Column:
    """Code-to-value lookup through a literal map; unknown or NULL codes give NULL.

    The map literal is built in one expression (one call into the JVM)
    however many entries it has.
    """
    entries = ", ".join(f"{_sql_literal(k)}, {_sql_literal(v)}" for k, v in sorted(table.items()))
    return F.try_element_at(F.expr(f"map({entries})"), col(c))


def bracket_midpoint(c, brackets: Mapping) -> Column:
    """Bracket code to its midpoint value."""
    return lookup(c, {k: float(v) for k, v in brackets.items()})


def classify_all_of(cols: Iterable, yes=1) -> Column:
    """NULL if any criterion is NULL; 1 when all equal ``yes``; otherwise 2."""
    cols = [col(c) for c in cols]
    present = cols[0].isNotNull()
    all_yes = cols[0] == F.lit(yes)
    for c in cols[1:]:
        present = present & c.isNotNull()
        all_yes = all_yes & (c == F.lit(yes))
    return F.when(present, F.when(all_yes, F.lit(1)).otherwise(F.lit(2)))


def filter_domain(df: DataFrame, predicate: Column | None = None, complete: Iterable = ()) -> DataFrame:
    """Keep a sub-population: rows where the predicate is true and ``complete`` columns are present."""
    if predicate is not None:
        df = df.where(truthy(predicate))
    complete = list(complete)
    if complete:
        df = df.dropna(subset=complete)
    return df
