"""Orientation and resolution classes of a video frame size."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Resolution classes by the shorter side of the frame: the largest short
# side (inclusive) of each class, in ascending order; anything longer is
# 'hi_res'.
RESOLUTION_LIMITS = [(300, "lo_res"), (420, "360p"), (600, "480p"), (900, "720p"), (1260, "1080p")]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def classify_shape(w, h) -> Column:
    """'horizontal' when w > h, 'vertical' when w < h, else 'square'."""
    w, h = _col(w), _col(h)
    return F.when(w > h, "horizontal").when(w < h, "vertical").otherwise("square")


def resolution_bucket(w, h) -> Column:
    """Resolution class by the shorter side; a square is named '<w>x<h>'."""
    w, h = _col(w), _col(h)
    short = F.least(w, h)
    bucket = None
    for limit, name in RESOLUTION_LIMITS:
        bucket = F.when(short <= limit, name) if bucket is None else bucket.when(short <= limit, name)
    bucket = bucket.otherwise("hi_res")
    return F.when(w == h, F.concat(w.cast("string"), F.lit("x"), h.cast("string"))).otherwise(bucket)
