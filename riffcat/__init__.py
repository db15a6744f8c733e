"""riffcat: consolidate, match and enrich music catalogues with Spark DataFrames.

The library rolls per-genre band lists up into one band table, links band names to
catalogue artists by name and genre, reports on match quality, attaches albums,
tracks and audio features, groups editions of the same album, builds word indexes
and repeatable random picks, and runs the matching incrementally on Structured
Streaming.  Every operator is a plain function from DataFrames to a DataFrame.
"""

__version__ = "0.1.0"
