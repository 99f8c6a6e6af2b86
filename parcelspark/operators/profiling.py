"""Structure, completeness and quality profiles of raw sale records.

Each profile is one scan and one aggregation: per-column or per-rule counts are
computed side by side in a single ``agg`` and then unpivoted into rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelspark.schema import CATEGORY_COLUMNS


def table_shape(records: DataFrame) -> DataFrame:
    """One row: the number of rows and of columns, before any cleaning."""
    return records.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.lit(len(records.columns)).cast("int").alias("n_columns"),
    )


def column_profile(records: DataFrame) -> DataFrame:
    """Type, row count and null count of every column, in one pass.

    Empty or blank strings are values, not missing ones.
    """
    fields = records.schema.fields
    sums = records.agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count_if(F.col(f.name).isNull()).alias(f"m{i}") for i, f in enumerate(fields)],
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.col("n_rows").alias("n_rows"),
                F.col(f"m{i}").alias("n_missing"),
            )
            for i, f in enumerate(fields)
        ]
    )
    return sums.select(F.inline(rows))


# Label sets the quality rules compare against, exactly as stored.
PROPERTY_TYPES = ["D", "S", "T", "F", "O"]
NEW_BUILD_FLAGS = ["Y", "N"]
TENURES = ["F", "L"]

QUALITY_RULES = [
    "price_missing",
    "price_not_positive",
    "date_missing",
    "property_type_missing",
    "property_type_unknown",
    "old_new_unknown",
    "duration_unknown",
    "county_missing",
    "county_untidy",
    "repeated_row",
]


def _rule_conditions() -> dict[str, F.Column]:
    c = F.col
    county = c("county")
    return {
        "price_missing": c("price").isNull(),
        "price_not_positive": c("price") <= 0,
        "date_missing": c("transfer_date").isNull(),
        "property_type_missing": c("property_type").isNull(),
        "property_type_unknown": c("property_type").isNotNull()
        & ~c("property_type").isin(*PROPERTY_TYPES),
        "old_new_unknown": c("old_new").isNotNull() & ~c("old_new").isin(*NEW_BUILD_FLAGS),
        "duration_unknown": c("duration").isNotNull() & ~c("duration").isin(*TENURES),
        "county_missing": county.isNull(),
        "county_untidy": county.isNotNull() & (county != F.trim(F.upper(county))),
    }


def quality_rule_counts(records: DataFrame) -> DataFrame:
    """Rows breaking each basic rule; every rule is reported, zero included.

    Identical rows are grouped first, by 128 bits of hash of the whole row and the outcome
    of each rule, so that no other column is shuffled; rule counts are then weighted sums
    over the groups, and ``repeated_row`` is rows minus groups.
    """
    rules = _rule_conditions()
    # The hash passes over nulls, so the places of the nulls are hashed with the values.
    nulls = F.concat(*[F.when(F.col(name).isNull(), "1").otherwise("0") for name in records.columns])
    hashes = [F.xxhash64(F.lit(seed), nulls, *records.columns).alias(f"_row{seed}") for seed in (1, 2)]
    outcomes = records.select(*hashes, *[cond.alias(name) for name, cond in rules.items()])
    groups = outcomes.groupBy(*outcomes.columns).agg(F.count(F.lit(1)).alias("_copies"))
    conds = {name: F.col(name) for name in rules}
    copies = F.col("_copies")
    sums = groups.agg(
        *[
            F.coalesce(F.sum(F.when(cond, copies)), F.lit(0)).cast("bigint").alias(name)
            for name, cond in conds.items()
        ],
        F.coalesce(F.sum(copies - 1), F.lit(0)).cast("bigint").alias("repeated_row"),
    )
    rows = F.array(
        *[
            F.struct(F.lit(name).alias("rule"), F.col(name).alias("n_rows"))
            for name in QUALITY_RULES
        ]
    )
    return sums.select(F.inline(rows))


def category_frequency(clean: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """How often each value, null included, occurs in each category column.

    The columns are unpivoted into (column_name, label) pairs and counted by one
    aggregation, so the table is scanned once for all columns.
    """
    cols = columns or CATEGORY_COLUMNS
    pairs = clean.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(name).alias("column_name"), F.col(name).alias("label"))
                    for name in cols
                ]
            )
        )
    )
    return pairs.groupBy("column_name", "label").agg(F.count(F.lit(1)).alias("n_rows"))
