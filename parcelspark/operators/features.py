"""Category dictionaries, encoding, feature assembly and the seeded split.

The dictionary is learned by one distributed aggregation: the four category
columns are unpivoted into (column_name, label) pairs, counted, and ranked per
column by count descending and label in binary order.  Only the ranked
dictionary, bounded by the number of distinct labels, reaches the driver, where
it becomes an MLlib ``StringIndexerModel`` that encodes rows inside the JVM.
A null or unseen label encodes as the column's label count.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import StringIndexerModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelspark.functions.columns import sale_month, sale_year, split_label
from parcelspark.schema import CATEGORY_COLUMNS, FEATURE_COLUMNS

# Encoded column written for each category column, in feature order.
INDEX_COLUMNS = dict(zip(CATEGORY_COLUMNS, FEATURE_COLUMNS[:4]))


def category_dictionary(
    clean: DataFrame, columns: list[str] | None = None, weight: str | None = None
) -> DataFrame:
    """(column_name, label, label_index) for every non-null label of each column.

    The most frequent label gets 0; equal counts are ordered by label in binary
    order.  The window ranks already-aggregated labels, so its partitions hold
    one row per distinct label, whatever the size of the input.  With ``weight``, a
    column says for how many sales each row stands.
    """
    cols = columns or CATEGORY_COLUMNS
    n = F.col(weight) if weight else F.lit(1)
    pairs = clean.select(
        n.alias("n"),
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(name).alias("column_name"), F.col(name).alias("label"))
                    for name in cols
                ]
            )
        )
    ).filter(F.col("label").isNotNull())
    counts = pairs.groupBy("column_name", "label").agg(F.sum("n").alias("n"))
    w = Window.partitionBy("column_name").orderBy(F.col("n").desc(), F.col("label").asc())
    return counts.select(
        "column_name",
        "label",
        (F.row_number().over(w) - 1).cast("double").alias("label_index"),
    )


def indexer_from_dictionary(
    dictionary: DataFrame,
    columns: list[str] | None = None,
    output_columns: list[str] | None = None,
    unknown_labels: str = "keep",
) -> PipelineModel:
    """Build the encoding model from a ranked dictionary.

    Collects the dictionary (one row per distinct label) and builds one
    single-column ``StringIndexerModel`` per category column, each with its own
    label count as the index of null and unseen labels.  With
    ``unknown_labels="error"`` encoding such a label fails instead.
    """
    cols = columns or CATEGORY_COLUMNS
    outs = output_columns or [INDEX_COLUMNS[c] for c in cols]
    labels: dict[str, list[tuple[float, str]]] = {c: [] for c in cols}
    for row in dictionary.collect():
        if row["column_name"] in labels:
            labels[row["column_name"]].append((row["label_index"], row["label"]))
    stages = [
        StringIndexerModel.from_labels(
            [label for _, label in sorted(labels[c])],
            inputCol=c,
            outputCol=out,
            handleInvalid=unknown_labels,
        )
        for c, out in zip(cols, outs)
    ]
    return PipelineModel(stages=stages)


def require_labels(rows: DataFrame, weight: str) -> None:
    """Raise an error that names the category columns in which sales lack a label."""
    missing = rows.agg(*[F.sum(F.when(F.col(c).isNull(), F.col(weight))).alias(c) for c in CATEGORY_COLUMNS]).first()
    found = {column: n for column, n in missing.asDict().items() if n}
    if found:
        raise ValueError(f"sales without a category label, by column: {found}")


def dictionary_frame(spark, encoder: PipelineModel) -> DataFrame:
    """The dictionary held by an encoding model, as (column_name, label, label_index)."""
    rows = [
        (stage.getInputCol(), label, float(i))
        for stage in encoder.stages
        for i, label in enumerate(stage.labels)
    ]
    return spark.createDataFrame(rows, "column_name string, label string, label_index double")


def encode_categories(clean: DataFrame, indexer: PipelineModel) -> DataFrame:
    """Each row's four category values replaced by their dictionary indexes."""
    return indexer.transform(clean)


def with_calendar(df: DataFrame, date_col: str = "transfer_date") -> DataFrame:
    """Add sale_year and sale_month (as doubles, the model's feature type)."""
    return df.withColumns(
        {
            "sale_year": sale_year(date_col).cast("double"),
            "sale_month": sale_month(date_col).cast("double"),
        }
    )


def assemble_features(encoded: DataFrame) -> DataFrame:
    """transaction_id, the six features in model order, and price as scalar columns."""
    return with_calendar(encoded).select(
        "transaction_id", *[F.col(c).cast("double").alias(c) for c in FEATURE_COLUMNS], "price"
    )


def train_test_split(
    clean: DataFrame, key: str = "transaction_id", seed: int = 42, fraction: float = 0.8
) -> DataFrame:
    """Label each row 'train' or 'test' by a seeded hash of its key.

    A narrow projection: no shuffle, no dependence on partitioning or order,
    and rows sharing a key always share a split.
    """
    return clean.withColumn("split", split_label(key, seed, fraction))


def random_split(rows: DataFrame, seed: int = 42, fraction: float = 0.8) -> DataFrame:
    """Label each row 'train' or 'test' by a seeded draw of its own, for rows without a key.

    Equal rows can fall into different splits.  Draws follow the order of the input's
    partitions, so save the result before using its splits in separate jobs.
    """
    return rows.withColumn("split", F.when(F.rand(seed) < fraction, "train").otherwise("test"))
