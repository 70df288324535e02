"""Colours and tooltips for stop markers on the map."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

Colour = tuple[int, int, int]

# RGB endpoints of each colour scale, and the mean delays that map to those endpoints.
ORANGE_TO_BLUE = ((255, 165, 0), (0, 0, 255))
GREEN_TO_RED = ((0, 128, 0), (255, 0, 0))
SCALE_MIN_DELAY = 0.5
SCALE_MAX_DELAY = 7.0

# Scales an intensity in [0, 1] so that flooring it gives each byte value an equal range.
_INTENSITY_TO_BYTE = 255.9999

# Tooltip placeholders: stop names, routes, departure count and mean delay.
TOOLTIP_FORMAT = (
    "<b>Stop Name(s):</b> %s<br><b>Routes:</b> %s<br>"
    "<b>Departures Recorded:</b> %d<br><b>Average Delay:</b> %s minutes"
)


def marker_colour(mean_delay: Column, scale: tuple[Colour, Colour]) -> Column:
    """Linearly interpolate an opaque ``#rrggbbff`` colour for a mean delay; null if the delay is null."""
    fraction = (mean_delay - SCALE_MIN_DELAY) / (SCALE_MAX_DELAY - SCALE_MIN_DELAY)
    fraction = F.least(F.greatest(fraction, F.lit(0.0)), F.lit(1.0))
    channels = [
        F.floor(((1 - fraction) * start + fraction * end) / 255 * _INTENSITY_TO_BYTE)
        for start, end in zip(*scale)
    ]
    return F.when(mean_delay.isNotNull(), F.format_string("#%02x%02x%02xff", *channels))


def tooltip_text(
    stop_names: Column, routes: Column, delay_count: Column, mean_delay: Column
) -> Column:
    """Format the tooltip, rounding the mean delay half-even to one decimal; null if the delay is null."""
    mean_text = F.bround(mean_delay, 1).cast("decimal(18,1)").cast("string")
    return F.when(
        mean_delay.isNotNull(),
        F.format_string(TOOLTIP_FORMAT, stop_names, routes, delay_count, mean_text),
    )
