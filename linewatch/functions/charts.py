"""Render small area charts as PNG images on the executors."""

import struct
import sys
import zlib

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

# Pickle this module by value so that executors need only numpy and pandas installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

WIDTH, HEIGHT, MARGIN = 360, 140, 20
PALETTE = {
    "paper": (255, 255, 255),
    "grid": (225, 228, 232),
    "area": (198, 222, 244),
    "ink": (31, 96, 168),
}
PAPER, GRID, AREA, INK = range(len(PALETTE))

# 3x5 bitmap font for the scale label, encoded as one octal digit per row.
GLYPHS = {
    "0": "75557",
    "1": "26227",
    "2": "71747",
    "3": "71717",
    "4": "55711",
    "5": "74717",
    "6": "74757",
    "7": "71122",
    "8": "75757",
    "9": "75717",
    ".": "00002",
    "K": "55655",
    "M": "57755",
    "G": "74557",
    "T": "72222",
    "P": "75744",
    "E": "74647",
}


def render_chart_png(points: Column | str) -> Column:
    """Render an array of evenly spaced, non-negative values as a PNG chart; nulls are left blank."""

    @pandas_udf("binary")
    def render_udf(series: pd.Series) -> pd.Series:
        return series.map(
            lambda values: encode_png(
                rasterize_step_chart(np.asarray(values, dtype=float))
            )
        )

    return render_udf(points)


def rasterize_step_chart(values: np.ndarray) -> np.ndarray:
    """Return the palette indexes of a step chart scaled from zero to the maximum value, which is labelled above it."""
    rows = np.arange(HEIGHT)[:, None]
    baseline = HEIGHT - 1
    pixels = np.full((HEIGHT, WIDTH), PAPER, dtype=np.uint8)
    pixels[np.linspace(MARGIN, baseline, 5).astype(int)] = GRID
    if np.isnan(values).all():
        return pixels
    peak = np.nanmax(values)
    line_y = np.rint(baseline - values / (peak or 1) * (baseline - MARGIN))[
        np.arange(WIDTH) * len(values) // WIDTH
    ]
    pixels[rows > line_y] = AREA
    pixels[(rows == line_y) | (rows == line_y - 1)] = INK
    for i, character in enumerate(format_scale_label(peak)):
        bitmap = np.array(
            [[int(row) >> bit & 1 for bit in (2, 1, 0)] for row in GLYPHS[character]],
            dtype=bool,
        )
        pixels[4:14, 4 + 8 * i : 10 + 8 * i][
            bitmap.repeat(2, axis=0).repeat(2, axis=1)
        ] = INK
    return pixels


def format_scale_label(value: float) -> str:
    """Format a value with a magnitude suffix, such as `12.5M`."""
    exponent = int(np.log10(max(value, 1)) // 3)
    return (
        f"{value / 1000**exponent:.1f}" + ("", "K", "M", "G", "T", "P", "E")[exponent]
    )


def encode_png(pixels: np.ndarray) -> bytes:
    def encode_chunk(chunk_type: bytes, data: bytes) -> bytes:
        return (
            struct.pack(">I", len(data))
            + chunk_type
            + data
            + struct.pack(">I", zlib.crc32(chunk_type + data))
        )

    height, width = pixels.shape
    unfiltered_scanlines = np.insert(pixels, 0, 0, axis=1).tobytes()
    return (
        b"\x89PNG\r\n\x1a\n"
        + encode_chunk(b"IHDR", struct.pack(">IIBBBBB", width, height, 8, 3, 0, 0, 0))
        + encode_chunk(b"PLTE", b"".join(map(bytes, PALETTE.values())))
        + encode_chunk(b"IDAT", zlib.compress(unfiltered_scanlines))
        + encode_chunk(b"IEND", b"")
    )
