"""Declarative column-level data quality rules, run together with one scan per table and no joins."""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from touchline.errors import DataQualityError
from touchline.functions.expressions import named_exprs, quoted, text_literal
from touchline.operators.frames import create_small_dataframe, union_all

ERROR, WARN, PASS = "error", "warn", "pass"

log = logging.getLogger(__name__)

TableReader = Callable[[str], DataFrame]

# Failure count per value for each test, given its row count. Values found in a parent are excluded.
_FAILURE_COUNT_SQL = {
    "not_null": "row_count",
    "unique": "int(row_count > 1)",
    "accepted_values": "1",
    "relationships": "row_count",
}
_PARENT_MARKER = -1
_IS_MD5 = "octet_length(value) = 32 AND lower(hex(unhex(value))) <=> value"


@dataclass(frozen=True)
class Rule:
    """A data quality test on one column. Create it with one of the four factory functions below."""

    table: str
    column: str
    test: str
    severity: str = ERROR
    parent: tuple[str, str] | None = None
    accepted: tuple = ()


def not_null(table: str, column: str, severity: str = ERROR) -> Rule:
    """Create a rule that counts rows where the column is null."""
    return Rule(table, column, "not_null", severity)


def unique(table: str, column: str, severity: str = ERROR) -> Rule:
    """Create a rule that counts non-null values occurring more than once."""
    return Rule(table, column, "unique", severity)


def accepted_values(
    table: str, column: str, values: Collection[int | str], severity: str = ERROR
) -> Rule:
    """Create a rule that counts distinct non-null values not in ``values``."""
    return Rule(table, column, "accepted_values", severity, accepted=tuple(values))


def relationships(
    table: str, column: str, parent: tuple[str, str], severity: str = ERROR
) -> Rule:
    """Create a rule that counts rows whose non-null value is not in the parent (table, column)."""
    return Rule(table, column, "relationships", severity, parent=parent)


@dataclass(frozen=True)
class RuleResult:
    """A rule and its failure count."""

    rule: Rule
    failures: int

    @property
    def status(self) -> str:
        return self.rule.severity if self.failures else PASS


def failing_values(
    rules: Sequence[Rule], read: TableReader, hashed: bool = False
) -> DataFrame:
    """Return (rule_no, value, failures) per failing value, where ``rule_no`` indexes ``rules``.

    Each table's candidate values are unpivoted as strings and checked in a single aggregation.
    Partial aggregation before the shuffle reduces a skewed value to one row per task. Rules with
    the same parent share that row but keep separate counts, and MD5 keys are shuffled as 16-byte
    binary. With ``hashed``, uniqueness rules detect duplicate 64-bit hashes and do not report the
    original values.
    """
    rule_groups = defaultdict(list)
    for rule_no, rule in enumerate(rules):
        rule_groups[rule.parent or rule_no].append(rule_no)
    stack_rows_by_table = defaultdict(list)
    for group_no, rule_nos in enumerate(rule_groups.values()):
        for position, rule in enumerate(rules[rule_no] for rule_no in rule_nos):
            value_sql = _candidate_value_sql(rule)
            hash_sql = "0L"
            if hashed and rule.test == "unique":
                value_sql, hash_sql = f"left({value_sql}, 0)", f"xxhash64({value_sql})"
            stack_rows_by_table[rule.table].append(
                f"{group_no}, {position}, {value_sql}, {hash_sql}"
            )
        if parent := rules[rule_nos[0]].parent:
            table, column = parent
            stack_rows_by_table[table].append(
                f"{group_no}, {_PARENT_MARKER}, string({quoted(column)}), 0L"
            )
    stack_columns = "group_no, place, value, digest"
    candidates_df = union_all(
        read(name).selectExpr(
            f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS ({stack_columns})"
        )
        for name, stack_rows in stack_rows_by_table.items()
    )
    counts_sql = ", ".join(
        f"count_if(place = {i})" for i in range(max(map(len, rule_groups.values())))
    )
    rule_groups_sql = ", ".join(
        f"array({', '.join(map(str, rule_nos))})" for rule_nos in rule_groups.values()
    )
    failures_sql = ", ".join(
        f"{rule_no}, {_FAILURE_COUNT_SQL[rule.test]}"
        for rule_no, rule in enumerate(rules)
    )
    return (
        candidates_df.where("value IS NOT NULL")
        .selectExpr("*", f"{_IS_MD5} AS is_md5")
        .selectExpr("*", "if(is_md5, unhex(value), binary(value)) AS bytes")
        .groupBy("group_no", "is_md5", "bytes", "digest")
        .agg(
            *named_exprs(
                counts=f"array({counts_sql})",
                has_parent=f"bool_or(place = {_PARENT_MARKER})",
            )
        )
        .where("NOT has_parent")
        .selectExpr("*", "posexplode_outer(counts) AS (place, row_count)")
        .where("row_count > 0")
        .selectExpr("*", f"get(array({rule_groups_sql})[group_no], place) AS rule_no")
        .selectExpr(
            "rule_no",
            "if(is_md5, lower(hex(bytes)), string(bytes)) AS value",
            f"bigint(decode(rule_no, {failures_sql})) AS failures",
        )
        .where("failures > 0")
    )


def run_rules(
    rules: Sequence[Rule], read: TableReader, expect_unique: bool = False
) -> list[RuleResult]:
    """Run all rules, loading tables by name with ``read``. Failures are logged, not raised.

    With ``expect_unique``, only hashes of unique columns are shuffled, and the actual values are
    compared in a second pass if a duplicate hash is found. The results are the same either way.
    """
    failure_counts = dict(enumerate(_count_failures(rules, read, expect_unique)))
    if expect_unique:
        rules_to_recheck = {
            i: rule
            for i, rule in enumerate(rules)
            if rule.test == "unique" and failure_counts[i]
        }
        failure_counts.update(
            zip(
                rules_to_recheck,
                _count_failures(list(rules_to_recheck.values()), read),
                strict=True,
            )
        )
    failure_counts = {
        rule_no: failures for rule_no, failures in failure_counts.items() if failures
    }
    for rule_no, failures in sorted(failure_counts.items()):
        rule = rules[rule_no]
        qualified_column = f"{rule.table}.{rule.column}"
        log.warning(
            "%s: %s fails %s (%d)", rule.severity, qualified_column, rule.test, failures
        )
    return [
        RuleResult(rule, failure_counts.get(rule_no, 0))
        for rule_no, rule in enumerate(rules)
    ]


def require_passed(results: Sequence[RuleResult]) -> None:
    """Raise ``DataQualityError`` listing the failed rules, if there are any."""
    failed_rules = [result.rule for result in results if result.failures]
    if failed_rules:
        raise DataQualityError(
            ", ".join(f"{r.table}.{r.column} fails {r.test}" for r in failed_rules)
        )


def results_to_dataframe(
    spark: SparkSession, results: Sequence[RuleResult]
) -> DataFrame:
    """Convert results to a DataFrame with one row per rule, for storage and reporting."""
    return create_small_dataframe(
        spark,
        [
            (
                r.rule.table,
                r.rule.column,
                r.rule.test,
                r.rule.severity,
                r.failures,
                r.status,
            )
            for r in results
        ],
        "table_name string, column_name string, test_name string, severity string, "
        "failures bigint, status string",
    ).coalesce(1)


def _count_failures(
    rules: Sequence[Rule], read: TableReader, hashed: bool = False
) -> list[int]:
    if not rules:
        return []
    failure_counts = dict(
        failing_values(rules, read, hashed).groupBy("rule_no").sum("failures").collect()
    )
    return [failure_counts.get(rule_no, 0) for rule_no in range(len(rules))]


def _candidate_value_sql(rule: Rule) -> str:
    """Build SQL for the string value to check, which is null if the row passes without aggregation."""
    value_sql = f"string({quoted(rule.column)})"
    if rule.test == "not_null":
        return f"if({quoted(rule.column)} IS NULL, 'null', NULL)"
    if rule.accepted:
        accepted_sql = ", ".join(text_literal(str(value)) for value in rule.accepted)
        return f"if({value_sql} IN ({accepted_sql}), NULL, {value_sql})"
    return value_sql
