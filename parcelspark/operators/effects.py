"""Price models that score raw sale records, and the one that gives every label its own effect.

Each is an MLlib ``PipelineModel`` that takes sales as delivered and adds ``prediction``, so any
of them can be saved, reloaded and applied alike.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelspark.operators.model import fit_regression
from parcelspark.schema import CATEGORY_COLUMNS

CALENDAR = "double(year(transfer_date)) AS sale_year, double(month(transfer_date)) AS sale_month"
#: Label of a missing value; real labels begin with '='.
MISSING = "missing"


def label_sql(column: str) -> str:
    return f"coalesce('=' || trim(upper({column})), '{MISSING}')"


def text_sql(text: str) -> str:
    """A text as an SQL literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def label_of(column: str) -> Column:
    """Upper-cased text without outer spaces; a missing value is a label of its own."""
    return F.expr(label_sql(column))


def mean_model(price: float) -> PipelineModel:
    """Predicts one price for every sale."""
    return PipelineModel(stages=[SQLTransformer(statement=f"SELECT *, double({price!r}) AS prediction FROM __THIS__")])


def on_raw_sales(model: PipelineModel) -> PipelineModel:
    """A model that needs sale_year and sale_month, as one that derives them itself."""
    return PipelineModel(stages=[SQLTransformer(statement=f"SELECT *, {CALENDAR} FROM __THIS__"), *model.stages])


def fit_label_effects(training: DataFrame) -> tuple[PipelineModel, dict[str, dict[str, float]]]:
    """Least squares of the logarithm of price on year, month and an indicator per label.

    ``training`` has cells of sales with avg_log_price and n_sales.  One label per column needs
    no indicator beside the intercept; its effect is 0, as is that of a label never learned.
    Returns the model, which predicts prices, and the effects by column and label.
    """
    labels = {column: f"{column}_label" for column in CATEGORY_COLUMNS}
    cells = training.select(
        "n_sales", "avg_log_price", "sale_year", "sale_month", *[label_of(c).alias(name) for c, name in labels.items()]
    )
    names = list(labels.values())
    indexer = StringIndexer(inputCols=names, outputCols=[f"{n}_index" for n in names]).fit(cells)
    # A column with a single label has no effect to learn, and the encoder rejects it.
    varied = [(c, known) for c, known in zip(CATEGORY_COLUMNS, indexer.labelsArray) if len(known) > 1]
    vectors = [f"{c}_vector" for c, _ in varied]
    encoded = indexer.transform(cells)
    if varied:
        encoder = OneHotEncoder(inputCols=[f"{c}_label_index" for c, _ in varied], outputCols=vectors)
        encoded = encoder.fit(encoded).transform(encoded)
    packed = VectorAssembler(inputCols=["sale_year", "sale_month", *vectors], outputCol="features").transform(encoded)
    fitted = fit_regression(packed, label="avg_log_price", weightCol="n_sales")

    weights = iter(fitted.coefficients.toArray().tolist())
    by_year, by_month = next(weights), next(weights)
    effects = {c: {label: 0.0 for label in known} for c, known in zip(CATEGORY_COLUMNS, indexer.labelsArray)}
    for column, known in varied:
        effects[column] |= {label: next(weights) for label in known[:-1]}
    terms = [f"double({fitted.intercept!r})", f"double({by_year!r}) * year(transfer_date)"]
    terms.append(f"double({by_month!r}) * month(transfer_date)")
    for column, known in effects.items():
        pairs = ", ".join(f"{text_sql(label)}, double({effect!r})" for label, effect in known.items())
        terms.append(f"coalesce(try_element_at(map({pairs}), {label_sql(column)}), 0)")
    statement = f"SELECT *, exp({' + '.join(terms)}) AS prediction FROM __THIS__"
    return PipelineModel(stages=[SQLTransformer(statement=statement)]), effects
