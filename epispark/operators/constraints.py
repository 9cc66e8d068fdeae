"""Table constraints, and validation that splits raw rows into loadable and rejected rows."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, row_number, xxhash64

from epispark.definitions import CRITICAL_CASE_CODES, VALID_CODES
from epispark.functions.columns import any_of, column, first_match, is_not_in
from epispark.operators.keys import (
    window_by_key,
    group_for_join,
    join_on_id,
    keep_first,
    null_safe_join,
)
from epispark.operators.shapes import count_conditions
from epispark.operators.skew import HotKeys, KeyBits, salted_join
from epispark.schemas import CASES, CONTACTS, JURISDICTIONS, LAB_RESULTS, Feed

LOADED = "loaded"


@dataclass(frozen=True)
class TableConstraints:
    """Constraints for a feed. Its id column is the primary key; code list and range checks allow nulls."""

    feed: Feed
    not_null: tuple[str, ...]
    codes: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    ranges: Mapping[str, tuple[float, float]] = field(default_factory=dict)
    parent: Feed | None = None

    def row_violations(self) -> dict[tuple[str, str], Column]:
        """Return the violation condition of each row-level constraint, keyed by constraint kind and field."""
        required = (self.feed.id_column, *self.not_null)
        return {
            **{("not_null", name): column(name).isNull() for name in required},
            **{
                ("check", name): is_not_in(name, codes)
                for name, codes in self.codes.items()
            },
            **{
                ("check", name): ~column(name).between(*bounds)
                for name, bounds in self.ranges.items()
            },
        }

    def first_violation(self) -> Column:
        """Return the kind of the first row-level constraint that a row violates, or null if there is none."""
        by_kind: dict[str, list[Column]] = {}
        for (kind, _), violated in self.row_violations().items():
            by_kind.setdefault(kind, []).append(violated)
        return first_match(
            {kind: any_of(violations) for kind, violations in by_kind.items()}
        )


# Required fields and allowed values for the four declared tables.
TABLE_CONSTRAINTS = (
    TableConstraints(
        CASES,
        not_null=(
            "disease_code",
            "disease_name",
            "report_source",
            "jurisdiction_id",
            "case_status",
            "investigation_status",
            "data_source",
        ),
        codes=CRITICAL_CASE_CODES,
        ranges={"completeness_score": (0, 100)},
    ),
    TableConstraints(
        LAB_RESULTS,
        not_null=("case_id", "specimen_type", "test_type", "result", "lab_name"),
        codes=VALID_CODES[LAB_RESULTS],
        parent=CASES,
    ),
    TableConstraints(CONTACTS, not_null=("case_id", "contact_status"), parent=CASES),
    TableConstraints(JURISDICTIONS, not_null=tuple(JURISDICTIONS.fields)),
)


def count_constraint_violations(
    raw: DataFrame, constraints: TableConstraints
) -> DataFrame:
    """Count violations of each not-null and check constraint. A row counts towards every constraint it violates."""
    violation_counts = count_conditions(
        raw, ["constraint_kind", "field"], constraints.row_violations()
    )
    return violation_counts.withColumnRenamed("matching_rows", "violations")


def with_row_numbers(raw: DataFrame, constraints: TableConstraints) -> DataFrame:
    """Add a ``row_no`` column, if absent, to distinguish rows with the same id."""
    if "row_no" in raw.columns:
        return raw
    id_window = window_by_key(raw, [constraints.feed.id_column]).orderBy(
        *constraints.feed.fields
    )
    return raw.withColumn("row_no", row_number().over(id_window).cast("long"))


def without(df: DataFrame, excluded: DataFrame, join_keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` that are not in ``excluded``, using a null-safe anti join on ``join_keys``."""
    return null_safe_join(df, excluded.select(*join_keys), join_keys, "left_anti")


def find_suspect_keys(
    raw: DataFrame,
    constraints: TableConstraints,
    loaded: DataFrame,
    parents: DataFrame | None,
) -> list[KeyBits]:
    """Find duplicate or already ``loaded`` primary keys and orphaned foreign keys, comparing only key columns."""
    valid_rows = raw.where(constraints.first_violation().isNull())
    primary_key = constraints.feed.id_column
    ids = valid_rows.select(primary_key).union(loaded.select(primary_key))
    suspect_keys = [
        KeyBits.of(
            primary_key,
            ids.groupBy(xxhash64(primary_key).alias("hash")).count().where("count > 1"),
        )
    ]
    if constraints.parent:
        foreign_key = constraints.parent.id_column
        orphan_keys = join_on_id(
            group_for_join(valid_rows, foreign_key).count(),
            parents.select(foreign_key),
            foreign_key,
            how="left_anti",
        )
        suspect_keys.append(
            KeyBits.of(
                foreign_key, orphan_keys.select(xxhash64(foreign_key).alias("hash"))
            )
        )
    return suspect_keys


def filter_rejection_candidates(
    raw: DataFrame, constraints: TableConstraints, suspect_keys: Sequence[KeyBits]
) -> DataFrame:
    """Return rows that violate a row-level constraint or may match ``suspect_keys``. All other rows are loadable."""
    return (
        _with_suspect_flag(raw, suspect_keys)
        .where(col("_doubt") | constraints.first_violation().isNotNull())
        .drop("_doubt")
    )


def filter_loadable_rows(
    raw: DataFrame,
    constraints: TableConstraints,
    loaded: DataFrame,
    parents: DataFrame | None,
    hot_keys: HotKeys | None = None,
    suspect_keys: Sequence[KeyBits] | None = None,
) -> DataFrame:
    """Return the first row that satisfies all constraints for each id not already in ``loaded``.

    Only rows that may match ``suspect_keys`` are shuffled for exact key checks. If ``suspect_keys`` is omitted,
    it is computed with ``find_suspect_keys``.
    """
    suspect_keys = (
        find_suspect_keys(raw, constraints, loaded, parents)
        if suspect_keys is None
        else suspect_keys
    )
    valid_rows = _with_suspect_flag(
        raw.where(constraints.first_violation().isNull()), suspect_keys
    )
    accepted_rows, suspect_rows = (
        valid_rows.where(condition).drop("_doubt")
        for condition in ("NOT _doubt", "_doubt")
    )
    if constraints.parent:
        foreign_key = constraints.parent.id_column
        suspect_rows = salted_join(
            suspect_rows,
            parents.select(foreign_key),
            foreign_key,
            "left_semi",
            spread_by="row_no",
            hot=hot_keys,
        )
    primary_key = constraints.feed.id_column
    return accepted_rows.unionByName(
        join_on_id(
            keep_first(suspect_rows, [primary_key]),
            loaded,
            primary_key,
            how="left_anti",
        )
    )


def _with_suspect_flag(df: DataFrame, suspect_keys: Sequence[KeyBits]) -> DataFrame:
    df = df.withColumn("_doubt", lit(False))
    for key_bits in suspect_keys:
        df = (
            key_bits.mark(df, "_marked")
            .withColumn("_doubt", expr("_doubt OR _marked"))
            .drop("_marked")
        )
    return df


def with_rejection_reason(
    rejected: DataFrame,
    constraints: TableConstraints,
    parents: DataFrame | None,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Add an ``outcome`` column with the kind of the first constraint that each rejected row violates."""
    if not constraints.parent:
        return rejected.withColumn(
            "outcome", coalesce(constraints.first_violation(), lit("primary_key"))
        )
    foreign_key = constraints.parent.id_column
    parent_keys = parents.select(foreign_key, lit(True).alias("_has_parent"))
    key_violation = first_match({"primary_key": "_has_parent"}, otherwise="foreign_key")
    return (
        salted_join(
            rejected, parent_keys, foreign_key, "left", spread_by="row_no", hot=hot_keys
        )
        .withColumn("outcome", coalesce(constraints.first_violation(), key_violation))
        .drop("_has_parent")
    )
