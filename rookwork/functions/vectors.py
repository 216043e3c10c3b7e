"""Column expressions for numeric arrays: class scores and image pixels."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import expr

from rookwork.functions.columns import quoted

# (channels, height, width)
IMAGE_SHAPE = (3, 32, 32)


def arg_max(col_name: str) -> Column:
    """Return the zero-based index of the maximum element, taking the first on ties."""
    return expr(
        f"int(array_position({quoted(col_name)}, array_max({quoted(col_name)})) - 1)"
    )


def log_softmax(col_name: str) -> Column:
    """Convert logits to log-probabilities, subtracting the maximum logit first for numerical stability."""
    logits = quoted(col_name)
    return expr(f"""aggregate(
        {logits},
        named_struct('top', double(array_max({logits})), 'mass', 0D),
        (seen, logit) -> named_struct('top', seen.top, 'mass', seen.mass + exp(logit - seen.top)),
        seen -> transform({logits}, logit -> logit - seen.top - ln(seen.mass)))""")


def is_image(col_name: str) -> Column:
    """Return true where the array has exactly one value in [0, 255] per pixel and channel."""
    pixels = quoted(col_name)
    # array_contains returns null if there is no match and the array contains a null, so null elements also fail.
    return expr(
        f"""size({pixels}) = {math.prod(IMAGE_SHAPE)} AND array_min({pixels}) >= 0
        AND array_max({pixels}) <= 255 AND NOT array_contains({pixels}, -1S)"""
    )


def scaled_pixels(col_name: str) -> Column:
    """Normalize pixel values from [0, 255] to [-1, 1]."""
    return expr(
        f"transform({quoted(col_name)}, pixel -> float((pixel / 255D - 0.5D) / 0.5D))"
    )
