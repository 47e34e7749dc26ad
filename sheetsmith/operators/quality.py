"""Data-quality rules as distributed aggregates.

A rule turns a column into a "violates" flag that is never null.  All rules of a table are counted in
one aggregate, so a table is scanned once however many rules it has, and every rule is reported rather
than only the first failure.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetsmith.functions import parse_timestamp, parse_timestamp_any
from sheetsmith.functions.patterns import DIGITS, EMAIL_LOOSE, EMAIL_STRICT, NAME, NAME_OR_EMPTY
from sheetsmith.functions.text import as_text

# Flag of a non-null value that breaks the rule; null values are decided by ``allow_null``.
RULE_TESTS: dict[str, Callable[[Column], Column]] = {
    "digits": lambda c: ~as_text(c).rlike(DIGITS),
    "email": lambda c: ~as_text(c).rlike(EMAIL_LOOSE),
    "email_strict": lambda c: ~as_text(c).rlike(EMAIL_STRICT),
    "name": lambda c: ~as_text(c).rlike(NAME),
    "name_or_empty": lambda c: ~as_text(c).rlike(NAME_OR_EMPTY),
    "timestamp": lambda c: parse_timestamp(c).isNull(),
    "dates_any": lambda c: parse_timestamp_any(c).isNull(),
}

# Whether a null value passes, when the caller does not say.
NULL_PASSES: dict[str, bool] = {
    "digits": True, "email": True, "name": True, "name_or_empty": True,
    "email_strict": False, "timestamp": False, "dates_any": False,
}


@dataclass(frozen=True)
class Rule:
    column: str
    rule: str
    allow_null: bool | None = None

    def violates(self) -> Column:
        allow = NULL_PASSES[self.rule] if self.allow_null is None else self.allow_null
        c = F.col(f"`{self.column}`")
        return F.when(c.isNull(), F.lit(not allow)).otherwise(F.coalesce(RULE_TESTS[self.rule](c), F.lit(True)))

    @property
    def label(self) -> str:
        return f"{self.column}:{self.rule}"


def rules_of(spec: Sequence[tuple[str, str] | Rule]) -> list[Rule]:
    return [r if isinstance(r, Rule) else Rule(*r) for r in spec]


def check_rules(df: DataFrame, spec: Sequence[tuple[str, str] | Rule], table_name: str | None = None) -> DataFrame:
    """One row per rule: ``(table_name, column_name, rule, n_rows, n_violations, passed)`` in one scan."""
    rules = rules_of(spec)
    aggs = [F.count(F.lit(1)).alias("n_rows")] + [F.count_if(r.violates()).alias(f"v{i}") for i, r in enumerate(rules)]
    rows = F.array(*[
        F.struct(F.lit(r.column).alias("column_name"), F.lit(r.rule).alias("rule"),
                 F.col("n_rows").alias("n_rows"), F.col(f"v{i}").alias("n_violations"))
        for i, r in enumerate(rules)])
    out = df.agg(*aggs).select(F.inline(rows))
    out = out.withColumn("passed", F.col("n_violations") == 0)
    if table_name is not None:
        out = out.select(F.lit(table_name).alias("table_name"), "*")
    return out


def check_tables(tables: Mapping[str, DataFrame], suite: Mapping[str, Sequence[tuple[str, str] | Rule]]) -> DataFrame:
    """Run a suite of rules over several tables: one aggregate per table, results stacked."""
    parts = [check_rules(tables[t], spec, t) for t, spec in suite.items() if spec and t in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def broken_rules(spec: Sequence[tuple[str, str] | Rule]) -> Column:
    """Sorted ``'column:rule'`` labels of the rules a row breaks (empty array when none)."""
    rules = rules_of(spec)
    if not rules:
        return F.array().cast("array<string>")
    return F.array_sort(F.array_compact(F.array(*[F.when(r.violates(), F.lit(r.label)) for r in rules])))


def n_broken_rules(spec: Sequence[tuple[str, str] | Rule]) -> Column:
    """How many rules a row breaks, without naming them."""
    return sum((r.violates().cast("int") for r in rules_of(spec)), F.lit(0))


def violating_rows(df: DataFrame, spec: Sequence[tuple[str, str] | Rule], column: str = "broken") -> DataFrame:
    """The rows breaking at least one rule, each with the sorted list of the rules it breaks."""
    return df.withColumn(column, broken_rules(spec)).where(F.size(column) > 0)


def split_by_rules(df: DataFrame, spec: Sequence[tuple[str, str] | Rule]) -> DataFrame:
    """Tag every row ``valid`` or ``quarantined`` (column ``status``) with the rules it breaks."""
    broken = broken_rules(spec)
    return df.withColumn("broken", broken).withColumn(
        "status", F.when(F.size("broken") > 0, F.lit("quarantined")).otherwise(F.lit("valid")))
