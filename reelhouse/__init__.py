"""reelhouse: a Spark-native movie rating warehouse.

Raw landing files of two streaming platforms (block-structured rating text and a
title CSV from one, tab-separated review exports from the other) are parsed,
conformed into one star schema of movies, dates and ratings, validated, loaded,
and queried with Spark DataFrames.
"""

from reelhouse.model import AMAZON, NETFLIX, PLATFORMS, Platform, Star

__all__ = ["AMAZON", "NETFLIX", "PLATFORMS", "Platform", "Star"]
