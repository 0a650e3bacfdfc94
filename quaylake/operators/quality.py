"""Named quality rules that warn, drop or fail.

A rule is a name, a Boolean SQL predicate and an action.  A predicate that evaluates
to null counts as a violation.  Every rule of a set is evaluated over every input row
before any row is dropped, so the counts do not depend on the order of the rules.

Fail rules are checked with an aggregate and raised from Python *before* anything is
written.  They are deliberately not written as row expressions that throw: Catalyst
may prune or short-circuit such an expression (a dropped ``assert_true`` column is
never evaluated, and a ``raise_error`` filter placed after a drop filter never sees the
dropped rows), which would let a bad row pass silently.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WARN = "warn"
DROP = "drop"
FAIL = "fail"
ACTIONS = (WARN, DROP, FAIL)


class QualityRuleViolation(RuntimeError):
    """A fail rule was broken; the update is aborted before any write."""

    def __init__(self, table: str, counts: dict[str, int]):
        self.table = table
        self.counts = counts
        detail = ", ".join(f"{rule}: {n} rows" for rule, n in counts.items())
        super().__init__(f"quality check failed for {table}: {detail}")


@dataclass(frozen=True)
class Rule:
    name: str
    predicate: str
    action: str = WARN

    def __post_init__(self):
        if self.action not in ACTIONS:
            raise ValueError(f"unknown action {self.action!r} for rule {self.name}")

    def passed(self) -> Column:
        """True when the row satisfies the rule; a null test is a violation."""
        return F.coalesce(F.expr(self.predicate), F.lit(False))


@dataclass(frozen=True)
class RuleSet:
    table: str
    rules: tuple[Rule, ...]

    def _rule_rows(self, counted: DataFrame, total_col: str, failed_prefix: str,
                   keys: list[str]) -> DataFrame:
        """Reshape one aggregated row per group into one row per rule."""
        entries = [
            F.struct(F.lit(r.name).alias("rule"), F.lit(r.action).alias("action"),
                     F.col(f"{failed_prefix}{i}").alias("failed"))
            for i, r in enumerate(self.rules)
        ]
        return (counted
                .select(*keys, F.col(total_col).alias("_total"),
                        F.explode(F.array(*entries)).alias("_r"))
                .select(*keys, F.lit(self.table).alias("table_name"),
                        F.col("_r.rule").alias("rule"), F.col("_r.action").alias("action"),
                        F.col("_total"), F.col("_r.failed").alias("_failed")))

    def _counts(self):
        aggs = [F.count(F.lit(1)).alias("_n")]
        aggs += [F.count_if(~r.passed()).alias(f"_f{i}") for i, r in enumerate(self.rules)]
        return aggs

    def metrics(self, df: DataFrame) -> DataFrame:
        """One row per rule: table_name, rule, action, passed_records, failed_records.

        All rules are counted in one aggregate (one pass, partial aggregation on the
        map side), then reshaped to rows.
        """
        counted = df.agg(*self._counts())
        rows = self._rule_rows(counted, "_n", "_f", [])
        return rows.select("table_name", "rule", "action",
                           (F.col("_total") - F.col("_failed")).alias("passed_records"),
                           F.col("_failed").alias("failed_records"))

    def metrics_by(self, df: DataFrame, group_col: str) -> DataFrame:
        """Per value of ``group_col`` and rule: evaluated and failed counts."""
        counted = df.groupBy(group_col).agg(*self._counts())
        rows = self._rule_rows(counted, "_n", "_f", [group_col])
        return rows.select(group_col, "table_name", "rule", "action",
                           F.col("_total").alias("evaluated"), F.col("_failed").alias("failed"))

    def violations(self, df: DataFrame, *keep: str) -> DataFrame:
        """One row per input row and rule it breaks: table_name, rule, action, then ``keep``."""
        flagged = F.array(*[
            F.when(~r.passed(), F.struct(F.lit(r.name).alias("rule"),
                                         F.lit(r.action).alias("action")))
            for r in self.rules
        ])
        return (df.select(*keep, F.explode(F.filter(flagged, lambda x: x.isNotNull())).alias("_v"))
                .select(F.lit(self.table).alias("table_name"), F.col("_v.rule").alias("rule"),
                        F.col("_v.action").alias("action"), *keep))

    def drop_rules(self) -> list[Rule]:
        return [r for r in self.rules if r.action == DROP]

    def fail_rules(self) -> list[Rule]:
        return [r for r in self.rules if r.action == FAIL]

    def keep_valid(self, df: DataFrame) -> DataFrame:
        """Rows that pass every drop rule."""
        for r in self.drop_rules():
            df = df.where(r.passed())
        return df

    def raise_on_failures(self, metrics_rows: list) -> None:
        """Raise when a collected metrics table shows a broken fail rule."""
        broken = {m["rule"]: int(m["failed_records"]) for m in metrics_rows
                  if m["action"] == FAIL and m["failed_records"]}
        if broken:
            raise QualityRuleViolation(self.table, broken)

    def enforce(self, df: DataFrame) -> list:
        """Count every rule, raise on a broken fail rule, return the metric rows.

        The metrics table has one row per rule, so collecting it is bounded by the
        rule count, not by the data.
        """
        rows = self.metrics(df).collect()
        self.raise_on_failures(rows)
        return rows

    def validated(self, df: DataFrame) -> DataFrame:
        """Check the fail rules now, then return the rows that pass the drop rules."""
        self.enforce(df)
        return self.keep_valid(df)
