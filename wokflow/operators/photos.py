"""Run object detection on food photos and parse the logs of an external detector."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count,
    count_if,
    inline,
    inline_outer,
    lit,
    posexplode,
    struct,
    transform,
    try_divide,
)
from pyspark.sql.types import StructType

from wokflow.functions.arrays import map_value, sorted_distinct
from wokflow.functions.images import decode_image
from wokflow.functions.messages import top_detection, parse_detector_log
from wokflow.operators.sizing import repartition_if_small

# Maps the detector's class labels to ingredient names.
LABEL_INGREDIENTS = {
    "Carrot": "紅蘿蔔",
    "Tomato": "番茄",
    "Cucumber": "黃瓜",
    "Cheese": "起司",
    "Cabbage": "甘藍",
}

# A detector takes a height x width x 3 RGB array and returns (label, confidence in percent) pairs.
Detector = Callable[[np.ndarray], Sequence[tuple[str, int]]]

# A decoder converts an image file's bytes to such an array, or raises ValueError or OSError.
Decoder = Callable[[bytes], np.ndarray]

_DETECTION_SCHEMA = (
    "detections array<struct<label string, confidence int>>, error string"
)


def parse_logged_detections(photos: DataFrame) -> DataFrame:
    """Parse `detections` from each photo's console log, then deduplicate so that only parsed entries are shuffled."""
    return photos.select(
        "photo_id", "user_id", parse_detector_log("detector_output").alias("detections")
    ).distinct()


def _read_pixels(image: pa.Scalar, decode: Decoder | None) -> np.ndarray:
    if not image.is_valid:
        raise ValueError("no image")
    if decode is not None:
        return decode(image.as_py())
    if image["error"].is_valid:
        raise ValueError(image["error"].as_py())
    shape = image["height"].as_py(), image["width"].as_py(), 3
    return np.frombuffer(image["pixels"].as_buffer(), np.uint8).reshape(shape)


def detect_in_images(
    images: DataFrame,
    load_detector: Callable[[], Detector],
    decode: Decoder | None = None,
) -> DataFrame:
    """Run object detection, replacing `image_bytes` with `detections`. The model is loaded once per task.

    Images are decoded in the JVM unless `decode` is given. Decoding failures are recorded in `error`.
    Detector exceptions fail the job, since they do not indicate a problem with the photo.
    """

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        detector = load_detector()
        detections_type = pa.list_(
            pa.struct([("label", pa.string()), ("confidence", pa.int32())])
        )

        def process_image(image: pa.Scalar) -> tuple[list | None, str | None]:
            try:
                pixels = _read_pixels(image, decode)
            except (ValueError, OSError) as error:
                return None, str(error)
            return [
                (label, int(confidence)) for label, confidence in detector(pixels)
            ], None

        for batch in batches:
            results = [process_image(image) for image in batch["image_bytes"]]
            yield (
                batch.drop_columns("image_bytes")
                .append_column(
                    "detections",
                    pa.array(
                        [detections for detections, _ in results], detections_type
                    ),
                )
                .append_column(
                    "error", pa.array([error for _, error in results], pa.string())
                )
            )

    schema = StructType(
        [*images.drop("image_bytes").schema, *StructType.fromDDL(_DETECTION_SCHEMA)]
    )
    images = repartition_if_small(images)
    if decode is None:
        images = images.withColumn(
            "image_bytes", decode_image(images.sparkSession, "image_bytes")
        )
    return images.mapInArrow(process_batches, schema)


def detect_in_photos(
    photos: DataFrame,
    load_detector: Callable[[], Detector],
    decode: Decoder | None = None,
) -> DataFrame:
    """Deduplicate redelivered photo messages by `photo_id`, then run `detect_in_images`."""
    deduplicated = photos.select("photo_id", "user_id", "image_bytes").dropDuplicates(
        ["photo_id"]
    )
    return detect_in_images(deduplicated, load_detector, decode)


def explode_detections(predictions: DataFrame) -> DataFrame:
    """Return one row per photo and detection, with its 1-based array position as `pos`."""
    exploded = predictions.select(
        "photo_id", posexplode("detections").alias("index", "entry")
    )
    return exploded.select(
        "photo_id", (col("index") + 1).alias("pos"), "entry.label", "entry.confidence"
    )


def label_ingredient(label: Column) -> Column:
    return map_value(label, LABEL_INGREDIENTS)


def best_detections(predictions: DataFrame) -> DataFrame:
    """Return each photo's highest-confidence label and its `ingredient`, with no fallback if the label is unmapped."""
    top_detections = predictions.select(
        "photo_id", "user_id", inline_outer(array(top_detection(col("detections"))))
    )
    return top_detections.withColumn("ingredient", label_ingredient(col("label")))


def build_pantries(predictions: DataFrame) -> DataFrame:
    """Build each photo's `pantry`: its sorted, distinct detected ingredients. Unmapped labels are skipped."""
    pantry = sorted_distinct(transform("detections.label", label_ingredient))
    return predictions.select("photo_id", "user_id", pantry.alias("pantry"))


def detector_agreement(
    logged_predictions: DataFrame, predictions: DataFrame
) -> DataFrame:
    """Count photos for each pair of top labels from two detectors. A null label means nothing was detected."""
    logged_labels, detected_labels = (
        best_detections(df).select("photo_id", "label")
        for df in (logged_predictions, predictions)
    )
    joined = logged_labels.toDF("photo_id", "logged_label").join(
        detected_labels.toDF("photo_id", "detected_label"), "photo_id"
    )
    counts = joined.groupBy("logged_label", "detected_label").agg(
        count("*").alias("n_photos")
    )
    return counts.withColumn(
        "agree", col("logged_label").eqNullSafe(col("detected_label"))
    )


def precision_recall_by_label(
    predictions: DataFrame, labels: Sequence[str] = tuple(LABEL_INGREDIENTS)
) -> DataFrame:
    """Compute per-label precision and recall of `detections` against `hand_labels`, skipping decoding failures."""

    def count_outcomes(label: str) -> Column:
        is_labeled = array_contains("hand_labels", label)
        is_detected = array_contains("detections.label", label)
        conditions = {
            "n_photos": lit(True),
            "n_labelled": is_labeled,
            "n_detected": is_detected,
            "n_correct": is_labeled & is_detected,
        }
        return struct(
            lit(label).alias("label"),
            *[count_if(condition).alias(name) for name, condition in conditions.items()]
        )

    counts = predictions.filter(col("error").isNull()).agg(
        array(*map(count_outcomes, labels)).alias("tallies")
    )
    metrics = {
        "precision": try_divide("n_correct", "n_detected"),
        "recall": try_divide("n_correct", "n_labelled"),
    }
    return counts.select(inline("tallies")).withColumns(metrics)
