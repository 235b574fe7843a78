"""Data-quality expectations: named row predicates that fail, drop or warn.

A rule holds for a row when its predicate is TRUE; FALSE and NULL are violations.

* ``fail``  the job raises with the rule and table name; nothing downstream of the
            failing plan is produced (writers stage their output, see ``sinks.tables``).
* ``drop``  violating rows are removed.
* ``warn``  rows stay; violations are only counted.

Fail rules are evaluated before drop rules, so a row that a drop rule would remove is
still checked.  The check is a filter (not a projected column) because Catalyst prunes
unused projections but must evaluate filters.  The guard is made non-deterministic
(its "pass" value reads the partition id) because Catalyst moves deterministic
predicates below aggregates, unions, joins and other filters -- a check that raises
must stay exactly where it is written, above the rows it is meant to see.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A named SQL predicate over a table's columns and what a violation does."""

    name: str
    predicate: str
    action: str = "fail"  # fail | drop | warn

    def violated_sql(self) -> str:
        return f"NOT coalesce(({self.predicate}), false)"

    def violated(self) -> Column:
        return F.expr(self.violated_sql())

    def holds(self) -> Column:
        """TRUE for a row that passes (NULL counts as a violation)."""
        return F.expr(f"coalesce(({self.predicate}), false)")


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def expect_not_null(columns: list[str], name: str = "is_not_null", action: str = "fail") -> Rule:
    return Rule(name, " AND ".join(f"{_quoted(c)} IS NOT NULL" for c in columns), action)


def expect_in_set(column: str, values: list[str], name: str, action: str = "fail") -> Rule:
    return Rule(name, f"{_quoted(column)} IN ({', '.join(_literal(v) for v in values)})", action)


def expect_or_fail(name: str, predicate: str) -> Rule:
    return Rule(name, predicate, "fail")


def expect_or_drop(name: str, predicate: str) -> Rule:
    return Rule(name, predicate, "drop")


def expect_or_warn(name: str, predicate: str) -> Rule:
    return Rule(name, predicate, "warn")


class ExpectationFailed(RuntimeError):
    pass


def failure_message(table: str, rule: Rule) -> str:
    return f"expectation {rule.name} failed on {table}"


# Always TRUE, but non-deterministic: pins a filter in place (see module docs).
PIN = "spark_partition_id() >= 0"


def _fail_guard_sql(table: str, rules: list[Rule], pinned: bool = True) -> str | None:
    fail_rules = [r for r in rules if r.action == "fail"]
    if not fail_rules:
        return None
    branches = " ".join(
        f"WHEN {r.violated_sql()} THEN raise_error({_literal(failure_message(table, r))})"
        for r in fail_rules)
    return f"CASE {branches} ELSE {PIN if pinned else 'true'} END"


def enforce(df: DataFrame, table: str, rules: list[Rule]) -> DataFrame:
    """Apply fail rules (raise), then drop rules (filter).  Warn rules pass rows through."""
    guard = _fail_guard_sql(table, rules)
    checked = df if guard is None else df.where(F.expr(guard))
    drops = [r for r in rules if r.action == "drop"]
    if drops:
        checked = checked.where(F.expr(" AND ".join(
            f"coalesce(({r.predicate}), false)" for r in drops)))
    return checked


def enforce_while_deduplicating(df: DataFrame, table: str, rules: list[Rule]) -> DataFrame:
    """DISTINCT rows of ``df`` with fail rules raised and drop rules applied.

    The rules are evaluated inside the de-duplicating aggregation, once per input row
    and on the already-typed columns.  A filter on those columns would be pushed
    below the aggregation and re-evaluate the (possibly expensive) expressions that
    produce them; an aggregate result cannot be pushed down.  A drop rule is
    computed the same way, so a row it removes is still checked by the fail rules.
    """
    guard = _fail_guard_sql(table, rules, pinned=False) or "true"
    drops = [r for r in rules if r.action == "drop"]
    keep = " AND ".join(f"coalesce(({r.predicate}), false)" for r in drops) or "true"
    grouped = df.groupBy(*df.columns).agg(F.expr(f"max({guard})").alias("_ok"),
                                          F.expr(f"max({keep})").alias("_keep"))
    # Pinned like the guards: a filter of a later layer must not reach below this one
    # and hide rows from its checks.
    return grouped.where(F.expr(f"_ok AND _keep AND {PIN}")).drop("_ok", "_keep")


def violation_counts(df: DataFrame, table: str, rules: list[Rule]) -> DataFrame:
    """One row per rule: table_name, rule_name, action, violations (zero included).

    One aggregation pass computes every rule's count (partial aggregation, no shuffle
    of rows).
    """
    aggs = [F.expr(f"count_if({r.violated_sql()})").alias(f"v{i}") for i, r in enumerate(rules)]
    counts = df.agg(*aggs)
    stacked = ", ".join(
        f"'{table}', '{r.name}', '{r.action}', v{i}" for i, r in enumerate(rules))
    return counts.selectExpr(
        f"stack({len(rules)}, {stacked}) as (table_name, rule_name, action, violations)")


def check_counts(counts: DataFrame) -> dict[tuple[str, str], int]:
    """Collect a (small, one row per rule) count table; raise on any failed fail rule."""
    rows = counts.collect()
    result = {(r.table_name, r.rule_name): int(r.violations) for r in rows}
    for r in rows:
        if r.action == "fail" and r.violations:
            raise ExpectationFailed(f"expectation {r.rule_name} failed on {r.table_name}: "
                                    f"{r.violations} rows")
    return result
