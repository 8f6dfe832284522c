"""Many-to-one lookup joins that tolerate skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import broadcast, coalesce, desc, expr, lit, xxhash64

from forecourt.functions.missing import quoted
from forecourt.schemas import SEGMENT_KEY
from forecourt.sources.scratch import checkpoint

BROADCAST_SETTING = "spark.forecourt.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 2**20
MAX_BROADCAST_KEYS = 4096

# Upper bounds on the memory used per value and per hash table entry.
VALUE_BYTES = 16
ENTRY_BYTES = 64

FALLBACK_LEVEL_FILTERS = {
    "model": "make IS NOT NULL AND model IS NOT NULL",
    "make": "make IS NOT NULL AND model IS NULL",
    "global": "make IS NULL AND model IS NULL",
}


@dataclass(frozen=True)
class Lookup:
    """A lookup table with one row per join key, and its estimated size in bytes."""

    table: DataFrame
    keys: Sequence[str]
    total_bytes: int
    widest_row: int

    @classmethod
    def of(cls, table: DataFrame, keys: Sequence[str]) -> Lookup:
        """Checkpoint ``table`` and estimate its size."""
        table = checkpoint(table)
        (size,) = table.agg(_estimate_size_bytes(table)).first()
        return cls(table, keys, *size)

    def attach(self, rows: DataFrame) -> DataFrame:
        """Left-join the lookup table to ``rows``.

        The table is broadcast if it fits within ``spark.forecourt.broadcastBytes``. Otherwise only
        the entries for the most frequent keys are broadcast, as many as fit. The remaining rows use
        a sort-merge join, with no hot keys left to skew a task.
        """
        keys = list(self.keys)
        broadcast_limit = int(
            rows.sparkSession.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES))
        )
        if self.total_bytes <= broadcast_limit:
            return rows.join(broadcast(self.table), keys, "left")
        is_hot_key = _is_frequent_key(
            rows, keys, min(MAX_BROADCAST_KEYS, broadcast_limit // self.widest_row)
        )
        hot_joined = rows.where(is_hot_key).join(
            broadcast(self.table.where(is_hot_key)), keys, "left"
        )
        return hot_joined.unionByName(
            rows.where(~is_hot_key).join(self.table.hint("merge"), keys, "left")
        )


@dataclass(frozen=True)
class FallbackLookup:
    """A hierarchical lookup of numeric values that falls back from model to make to global level.

    In ``table``, make-level rows have a null model, and the global row has a null make and model.
    """

    table: DataFrame
    by_model: Lookup
    by_make: Lookup
    overall: dict[str, float | None]

    @classmethod
    def of(cls, table: DataFrame) -> FallbackLookup:
        """Checkpoint ``table`` and split it by level."""
        return cls.of_stored(checkpoint(table))

    @classmethod
    def of_stored(cls, table: DataFrame) -> FallbackLookup:
        """Split ``table`` by level without checkpointing. It should be cheap to re-read."""
        value_cols = [name for name in table.columns if name not in SEGMENT_KEY]
        struct_sql = f"struct({', '.join(map(quoted, value_cols))})"
        model_size, make_size, global_row = table.agg(
            _estimate_size_bytes(table, FALLBACK_LEVEL_FILTERS["model"]),
            _estimate_size_bytes(table, FALLBACK_LEVEL_FILTERS["make"]),
            expr(
                f"first({struct_sql}) FILTER (WHERE {FALLBACK_LEVEL_FILTERS['global']})"
            ),
        ).first()
        models = table.where(FALLBACK_LEVEL_FILTERS["model"]).selectExpr(
            *SEGMENT_KEY, f"{struct_sql} AS _of_model"
        )
        makes = table.where(FALLBACK_LEVEL_FILTERS["make"]).selectExpr(
            "make", f"{struct_sql} AS _of_make"
        )
        return cls(
            table,
            Lookup(models, SEGMENT_KEY, *model_size),
            Lookup(makes, ["make"], *make_size),
            global_row.asDict() if global_row else dict.fromkeys(value_cols),
        )

    def fill(self, rows: DataFrame, level_column: str | None = None) -> DataFrame:
        """Fill null values and absent columns with the first non-null of the model, make and global values.

        If given, ``level_column`` is added with the most specific level that matches the row's keys.
        """
        input_cols = rows.columns
        fill_exprs = {}
        for name, global_value in self.overall.items():
            quoted_name = quoted(name)
            candidates = [quoted_name] if name in input_cols else []
            candidates += [f"_of_model.{quoted_name}", f"_of_make.{quoted_name}"]
            fill_exprs[name] = coalesce(
                expr(f"coalesce({', '.join(candidates)})"), lit(global_value)
            )
        if level_column:
            fill_exprs[level_column] = expr(
                "CASE WHEN _of_model IS NOT NULL THEN 'model' WHEN _of_make IS NOT NULL THEN 'make' "
                "ELSE 'global' END"
            )
        joined = self.by_make.attach(self.by_model.attach(rows)).withColumns(fill_exprs)
        return joined.selectExpr(
            *map(quoted, dict.fromkeys([*input_cols, *fill_exprs]))
        )


def fallback_level_column() -> Column:
    """Return the level of each fallback table row: ``model``, ``make`` or ``global``."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{level}'"
        for level, condition in FALLBACK_LEVEL_FILTERS.items()
    )
    return expr(f"CASE {when_clauses} END")


def collect_bounded(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small table, such as settings, to the driver. Raise ``ValueError`` if it exceeds ``limit`` rows."""
    collected = rows.take(limit + 1)
    if len(collected) > limit:
        raise ValueError(f"Expected at most {limit} {description}")
    return collected


def _estimate_size_bytes(table: DataFrame, condition: str = "true") -> Column:
    """Build an aggregate that estimates the total and maximum size in bytes of rows matching ``condition``."""
    terms = [f"{ENTRY_BYTES + VALUE_BYTES * len(table.columns)}L"]
    for name, dtype in table.dtypes:
        if dtype == "string":
            terms.append(f"coalesce(octet_length({quoted(name)}), 0)")
        elif dtype.startswith("array"):
            elements = (
                f"flatten({quoted(name)})"
                if dtype.startswith("array<array")
                else quoted(name)
            )
            terms.append(f"coalesce(array_size({elements}), 0) * {VALUE_BYTES}")
    row_bytes = f"if({condition}, {' + '.join(terms)}, 0)"
    return expr(f"struct(coalesce(sum({row_bytes}), 0), coalesce(max({row_bytes}), 0))")


def _is_frequent_key(rows: DataFrame, keys: list[str], count: int) -> Column:
    """Build a predicate matching the ``count`` most frequent keys in ``rows``, including null keys."""
    key_hash = xxhash64(*keys)
    top_keys = (
        rows.groupBy(key_hash.alias("key_hash"))
        .count()
        .orderBy(desc("count"))
        .take(count)
    )
    return key_hash.isin([row.key_hash for row in top_keys])
