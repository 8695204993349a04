"""A baseline food detector for photos that needs only NumPy."""

from collections.abc import Mapping

import numpy as np

_PIXELS_PER_BATCH = 1 << 16

# Reference RGB colour for each food that the baseline can detect.
FOOD_COLOURS = {
    "Carrot": (237, 130, 33),
    "Tomato": (205, 41, 36),
    "Cucumber": (43, 116, 50),
    "Cheese": (248, 220, 96),
    "Cabbage": (178, 217, 148),
}


def colour_detector(
    colours: Mapping[str, tuple[int, int, int]] = FOOD_COLOURS, tolerance: float = 50.0
):
    """Build a baseline detector that reports each food whose colour covers at least 1% of the photo.

    No model weights are needed. Confidence increases with coverage and similarity to the reference colour.
    """

    def detect(image: np.ndarray) -> list[tuple[str, int]]:
        pixels = image.reshape(-1, 3)
        palette = np.array(list(colours.values()), np.float32)
        match_counts, distance_sums = np.zeros((2, len(colours)))
        for start in range(0, len(pixels), _PIXELS_PER_BATCH):
            channels = pixels[start : start + _PIXELS_PER_BATCH].T.astype(
                np.float32, order="C"
            )
            distances = (
                np.sqrt(((channels - palette[:, :, None]) ** 2).sum(axis=1)) / tolerance
            )
            # Pale colours are close to grey, so a pixel must also be closer to the reference colour than to any grey.
            is_match = distances < np.minimum(
                1, np.linalg.norm(channels - channels.mean(axis=0), axis=0) / tolerance
            )
            match_counts += is_match.sum(axis=1)
            distance_sums += distances.sum(axis=1, where=is_match)
        detections = [
            (
                label,
                int(
                    100 * (1 - distance_sum / count / 4) * coverage / (coverage + 0.02)
                ),
            )
            for label, count, distance_sum, coverage in zip(
                colours, match_counts, distance_sums, match_counts / len(pixels)
            )
            if coverage >= 0.01
        ]
        return sorted(detections, key=lambda detection: -detection[1])

    return detect
