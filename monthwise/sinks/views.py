"""The four analyses published as SQL views over a loaded star.

Views are session views (``createOrReplaceTempView``): registering again
replaces the earlier definition, and each view answers plain SQL such as
``SELECT * FROM vw_gap_summary WHERE year = 2020``; Catalyst pushes such a
filter through the view into the star's scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from monthwise.operators import analysis
from monthwise.operators.star import Star

VIEW_NAMES = ("vw_monthly_series", "vw_inflation_vs_wages", "vw_gap_summary", "vw_biggest_gaps")


def analysis_views(star: Star, comparison_pairs: DataFrame) -> dict[str, DataFrame]:
    """Each view name with the DataFrame it stands for."""
    gaps = analysis.gap_summary(star, comparison_pairs)
    return {
        "vw_monthly_series": analysis.monthly_series(star),
        "vw_inflation_vs_wages": analysis.pivot_pair(star, comparison_pairs),
        "vw_gap_summary": gaps,
        "vw_biggest_gaps": analysis.biggest_gaps(gaps),
    }


def register_views(star: Star, comparison_pairs: DataFrame) -> tuple[str, ...]:
    """Register (or replace) the four views in the star's session; returns their names."""
    for name, frame in analysis_views(star, comparison_pairs).items():
        frame.createOrReplaceTempView(name)
    return VIEW_NAMES
