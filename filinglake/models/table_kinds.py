"""Classify segment and geographic revenue tables using hand-labelled examples."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filinglake.models.training import add_prior_examples
from filinglake.operators.html_tables import extract_tables

TABLE_KINDS = ("other", "segment", "geographic")
NUM_FEATURES = 2**13


def extract_table_terms(scanned_df: DataFrame) -> DataFrame:
    """Return each table that has at least one cell, with ``terms`` from its cell text, preceding text and shape."""
    shape_terms = F.expr("""array('shape:frame=' || (nested > 0),
                 'shape:rows=' || int(log2(size(rows))),
                 'shape:columns=' || int(log2(array_max(transform(rows, row -> size(row))))),
                 'shape:lead=' || int(log2(1 + length(lead))))""")
    tokens = F.concat(
        _tokenize(F.expr("array_join(flatten(rows), ' ')"), "cell:"),
        _tokenize(F.col("lead"), "lead:"),
    )
    # A wrapper table includes the text of its nested table, which does not describe the wrapper, so use shape only.
    terms = F.when(F.expr("nested > 0"), shape_terms).otherwise(
        F.concat(tokens, shape_terms)
    )
    tables_df = extract_tables(scanned_df).filter("exists(rows, row -> size(row) > 0)")
    return tables_df.select("fetch_id", "fetched_at", "table_pos", terms.alias("terms"))


def get_latest_labels(labels_df: DataFrame) -> DataFrame:
    """Return the latest non-null ``label`` for each labelled table."""
    return (
        labels_df.filter("kind IS NOT NULL")
        .groupBy("fetch_id", "table_pos")
        .agg(F.expr("max_by(kind, label_id) AS label"))
    )


def train_table_model(labelled_df: DataFrame) -> LogisticRegressionModel:
    """Fit a multinomial logistic regression on hashed terms."""
    label = (F.array_position(F.lit(list(TABLE_KINDS)), F.col("label")) - 1).cast(
        "double"
    )
    train_df = _with_features(
        labelled_df.filter(F.col("label").isin(*TABLE_KINDS))
    ).select("features", label.alias("label"))
    estimator = LogisticRegression(
        family="multinomial", regParam=0.02, maxIter=20, tol=1e-3, weightCol="weight"
    )
    return estimator.fit(
        add_prior_examples(
            train_df, NUM_FEATURES, [float(i) for i in range(len(TABLE_KINDS))]
        )
    )


def predict_table_kinds(
    tables_df: DataFrame, model: LogisticRegressionModel
) -> DataFrame:
    """Add a ``predicted`` column with each table's predicted kind."""
    predicted = F.get(F.lit(list(TABLE_KINDS)), F.expr("int(prediction)"))
    return model.transform(_with_features(tables_df)).select(
        *tables_df.columns, predicted.alias("predicted")
    )


def evaluate_table_model(predictions_df: DataFrame) -> DataFrame:
    """Compute per-class ``precision``, ``recall`` and ``f1`` on the labelled tables."""
    return (
        predictions_df.filter("label IS NOT NULL")
        .withColumn("kind", F.expr("explode(array_distinct(array(label, predicted)))"))
        .groupBy("kind")
        .agg(
            F.expr("count_if(label = kind) AS labelled"),
            F.expr("count_if(predicted = kind) AS found"),
            F.expr("count_if(label = predicted) AS correct"),
        )
        .selectExpr(
            "kind",
            "labelled",
            "try_divide(correct, found) AS precision",
            "try_divide(correct, labelled) AS recall",
            "2 * correct / (found + labelled) AS f1",
        )
    )


def _tokenize(text: Column, prefix: str) -> Column:
    """Return distinct prefixed tokens, normalizing every digit to 9 so that only a number's format matters."""
    normalized = F.translate(F.lower(text), "012345678", "9" * 9)
    tokens = F.regexp_extract_all(normalized, F.lit(r"\p{L}+|9[9,]*|[$%]"), 0)
    return F.transform(
        F.array_distinct(tokens), lambda token: F.concat(F.lit(prefix), token)
    )


def _with_features(tables_df: DataFrame) -> DataFrame:
    return HashingTF(
        inputCol="terms", outputCol="features", numFeatures=NUM_FEATURES, binary=True
    ).transform(tables_df)
