"""Tests for chat replies, questionnaires and photos. All messages and images are synthetic."""

import os
import struct
import zlib

import numpy as np
import pytest

from tests.support.compare import apply_column_function
from wokflow.functions.images import decode_image
from wokflow.operators.vision import FOOD_COLOURS, colour_detector


def _encode_png(pixels: np.ndarray, filter_type: int = 0) -> bytes:
    """Encode pixels as a PNG using the same filter type for every scanline."""
    height, width, channels = pixels.shape
    padded = np.pad(pixels.astype(int), [(1, 0), (1, 0), (0, 0)])
    left, up, upper_left = neighbours = np.array(
        [padded[1:, :-1], padded[:-1, 1:], padded[:-1, :-1]]
    )
    paeth = np.choose(
        np.abs(left + up - upper_left - neighbours).argmin(axis=0), neighbours
    )
    residuals = (
        pixels.astype(int) - [0, left, up, (left + up) // 2, paeth][filter_type]
    ).astype(np.uint8)
    chunks = [
        b"IHDR"
        + struct.pack(">IIBBBBB", width, height, 8, 2 if channels == 3 else 6, 0, 0, 0),
        b"IDAT"
        + zlib.compress(
            b"".join(
                bytes([filter_type]) + scanline.tobytes() for scanline in residuals
            )
        ),
        b"IEND",
    ]
    framed = (
        struct.pack(">I", len(chunk) - 4) + chunk + struct.pack(">I", zlib.crc32(chunk))
        for chunk in chunks
    )
    return b"\x89PNG\r\n\x1a\n" + b"".join(framed)


def _make_photo(*labels: str) -> bytes:
    pixels = np.zeros((8, 8, 3), np.uint8)
    for row, label in enumerate(labels):
        pixels[row] = FOOD_COLOURS[label]
    return _encode_png(pixels)


def _encode_image_with_java(
    spark,
    image_type: str,
    file_format: str,
    colour: tuple[int, int, int],
    side: int = 16,
) -> bytes:
    """Encode a solid-colour image using the given Java BufferedImage type."""
    java = spark._jvm.java
    image = java.awt.image.BufferedImage(
        side, side, getattr(java.awt.image.BufferedImage, image_type)
    )
    graphics = image.createGraphics()
    out = java.io.ByteArrayOutputStream()
    graphics.setColor(java.awt.Color(int.from_bytes(colour)))
    graphics.fillRect(0, 0, side, side)
    spark._jvm.javax.imageio.ImageIO.write(image, file_format, out)
    return bytes(out.toByteArray())


def _decode_images(spark, files: list[bytes]) -> list[np.ndarray | str]:
    """Return the pixel array for each file, or the error message if decoding fails."""
    return [
        image["error"]
        or np.frombuffer(image["pixels"], np.uint8).reshape(
            image["height"], image["width"], 3
        )
        for image in apply_column_function(
            spark, lambda content: decode_image(spark, content), files, "binary"
        )
    ]


@pytest.mark.parametrize("channels", [3, 4])
def test_png_round_trip_with_every_filter(spark, channels):
    pixels = np.random.default_rng(1).integers(
        256, size=(5, 7, channels), dtype=np.uint8
    )
    assert (
        np.array(
            _decode_images(
                spark, [_encode_png(pixels, filter_type) for filter_type in range(5)]
            )
        )
        == pixels[:, :, :3]
    ).all()


def test_rejects_truncated_or_corrupted_images(spark):
    png = _make_photo("Tomato")
    jpeg = _encode_image_with_java(
        spark, "TYPE_3BYTE_BGR", "jpg", (9, 99, 199), side=200
    )
    corrupted = [
        png[:offset] + bytes([png[offset] ^ 1]) + png[offset + 1 :]
        for offset in range(len(png))
    ]
    truncated = [file[:size] for file in (png, jpeg[:-10]) for size in range(len(file))]
    assert all(
        isinstance(result, str)
        for result in _decode_images(spark, corrupted + truncated)
    )


def test_preserves_greyscale_values(spark):
    files = [
        _encode_image_with_java(spark, "TYPE_BYTE_GRAY", file_format, (90, 90, 90))
        for file_format in ("png", "jpg")
    ]
    assert (np.array(_decode_images(spark, files)) == 90).all()


def test_baseline_detector_ranks_larger_region_first(spark):
    detections = colour_detector()(
        *_decode_images(spark, [_make_photo("Cheese", "Carrot", "Cheese")])
    )
    assert [label for label, _ in detections] == ["Cheese", "Carrot"]
