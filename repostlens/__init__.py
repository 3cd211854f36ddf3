"""repostlens: find influential accounts in a repost network and what they talk about.

The library turns post archives and repost edge files into a repost graph, ranks
accounts with PageRank, flags likely bots from their repost degrees and clique
patterns, filters live post feeds down to chosen accounts, and fits topic models
over a sliding window of their latest posts. Everything is expressed with Spark
DataFrames, Spark ML and Structured Streaming so that it scales out with the data.
"""

__version__ = "0.1.0"
