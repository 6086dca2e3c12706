"""Classify the layout of headerless files, since any bytes decode as records without an error.

Features are ratios of exact counts over the whole file, so they do not depend on how the file
was split into spans.
"""

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadbyte.functions.codec import RECORD_BITS, RECORD_BYTES
from quadbyte.functions.integers import sum_arrays
from quadbyte.operators.uniformity import count_set_bits
from quadbyte.sources import arrow, versions
from quadbyte.sources.spans import Columns, SpanBatch, map_spans
from quadbyte.workspace import materialize, qualify_path

MIN_FILE_BYTES = 64

# Bytes of plain text: tab, line feed, carriage return and the printable ASCII characters.
_TEXT_BYTES = [9, 10, 13, *range(32, 127)]

# Biased exponents of 32-bit floats of typical magnitude, from about 1e-5 to 1e9.
_FLOAT_EXPONENTS = (110, 157)

_COUNT_COLUMNS = (
    "records",
    "text",
    "floats",
    "small_at_even",
    "small_at_odd",
    "first_byte_zero",
    "last_byte_zero",
)
_TRAINING_ROWS_PER_TASK = 200_000
_MIN_TRAINING_TASKS = 8


def is_text(values: np.ndarray) -> np.ndarray:
    """Return a mask of the records whose four bytes are all plain-text characters."""
    is_text_byte = np.isin(np.arange(256), _TEXT_BYTES)
    return is_text_byte.take(values.view(np.uint8)).view(np.uint32) == 0x01010101


def _feature_counts(batch: SpanBatch) -> Columns:
    values = batch.values
    exponent = (values >> 23) & 0xFF
    is_small = values < 2**16
    is_odd = batch.positions() & 1 == 1
    masks = {
        "text": is_text(values),
        "floats": (exponent >= _FLOAT_EXPONENTS[0]) & (exponent <= _FLOAT_EXPONENTS[1]),
        "small_at_even": is_small & ~is_odd,
        "small_at_odd": is_small & is_odd,
        "first_byte_zero": values >> 24 == 0,
        "last_byte_zero": values & 0xFF == 0,
    }
    counts = {name: batch.sum(mask) for name, mask in masks.items()}
    set_bit_counts = arrow.matrix_column(count_set_bits(batch))
    return {**batch.keys, "records": batch.counts, **counts, "ones": set_bit_counts}


def layout_features(spans: DataFrame) -> DataFrame:
    """Extract a ``features`` array for each file, or null if it is too short to classify.

    Text and floats are detected by byte patterns, and 64-bit integers by small high words at even
    positions. Byte order is inferred from which end of the record has the more predictable bits.
    """
    schema = ", ".join(
        [*(f"{name} bigint" for name in _COUNT_COLUMNS), "ones array<bigint>"]
    )
    file_stats = (
        map_spans(spans, ["file_id"], _feature_counts, schema)
        .groupBy("file_id")
        .agg(
            *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
            sum_arrays("ones", RECORD_BITS),
        )
        .withColumn(
            "bias",
            F.transform(
                "ones", lambda count: F.abs(_fraction_of_records(count) * 2 - 1)
            ),
        )
    )
    bias = F.col("bias")

    def byte_bias(lowest_bit: int) -> Column:
        return (
            F.aggregate(
                F.slice(bias, lowest_bit + 1, 8), F.lit(0.0), lambda acc, x: acc + x
            )
            / 8
        )

    features = F.array(
        _fraction_of_records("text"),
        _fraction_of_records("floats"),
        _fraction_of_records("small_at_even") - _fraction_of_records("small_at_odd"),
        _fraction_of_records("first_byte_zero")
        - _fraction_of_records("last_byte_zero"),
        byte_bias(0),
        byte_bias(24),
        byte_bias(24) - byte_bias(0),
        byte_bias(16) - byte_bias(8),
        bias[31] - bias[7],
        bias[0] - bias[24],
    )
    is_long_enough = F.col("records") * RECORD_BYTES >= MIN_FILE_BYTES
    return file_stats.select(
        "file_id", F.when(is_long_enough, features).alias("features")
    )


def _fraction_of_records(count: Column | str) -> Column:
    return F.try_divide(count, "records")


def _to_feature_vectors(features: DataFrame) -> DataFrame:
    classifiable = features.filter(F.col("features").isNotNull())
    return classifiable.withColumn("features", array_to_vector("features"))


def train_layout_model(features: DataFrame, labels: DataFrame, folder: str) -> bool:
    """Fit a random forest to the labels that are not held out, and publish it at ``folder``.

    Returns False without publishing if the training set is empty. A random forest is robust to a
    few mislabeled files. Its sampling depends on partitioning, so partitions are derived from the
    data alone to make training reproducible on any cluster.
    """
    training_labels = labels.filter(~F.col("held_out")).select(
        "file_id", F.col("layout").alias("known")
    )
    training = materialize(
        _to_feature_vectors(features).join(training_labels, "file_id")
    )
    file_count = training.count()
    if file_count == 0:
        return False
    num_partitions = max(file_count // _TRAINING_ROWS_PER_TASK, _MIN_TRAINING_TASKS)
    training = training.repartition(num_partitions, "file_id").sortWithinPartitions(
        "file_id"
    )

    indexer = StringIndexer(inputCol="known", outputCol="label").fit(training)
    classifier = RandomForestClassifier(numTrees=60, maxDepth=6, maxBins=64, seed=1)
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="layout", labels=indexer.labels
    )
    model = Pipeline(stages=[classifier, label_decoder]).fit(
        indexer.transform(training)
    )
    with versions.replacing(qualify_path(features.sparkSession, folder)) as version:
        model.save(version)
    return True


def predict_layouts(features: DataFrame, folder: str) -> DataFrame:
    """Predict each file's ``layout`` and ``confidence`` using the model at ``folder``.

    Both are null for a file that is too short to classify.
    """
    version = versions.get_current(qualify_path(features.sparkSession, folder))
    if version is None:
        raise FileNotFoundError(f"No model has been published at {folder}")
    confidence = F.array_max(vector_to_array("probability")).alias("confidence")
    scored = PipelineModel.load(version).transform(_to_feature_vectors(features))
    too_short = with_null_predictions(features.filter(F.col("features").isNull()))
    return scored.select("file_id", "layout", confidence).union(too_short)


def with_null_predictions(features: DataFrame) -> DataFrame:
    """Return the files with a null ``layout`` and ``confidence``."""
    null = F.lit(None)
    return features.select(
        "file_id",
        null.cast("string").alias("layout"),
        null.cast("double").alias("confidence"),
    )


def held_out_accuracy(predictions: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute held-out accuracy per ``label``, plus an overall row with a null label."""
    held_out = labels.filter("held_out").select(
        "file_id", F.col("layout").alias("label")
    )
    labeled_predictions = predictions.filter(F.col("layout").isNotNull()).join(
        held_out, "file_id"
    )
    is_correct = (F.col("layout") == F.col("label")).cast("int")
    return labeled_predictions.rollup("label").agg(
        F.count("*").alias("files"), F.avg(is_correct).alias("accuracy")
    )
