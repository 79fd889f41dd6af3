"""linkmass: link analysis of large directed graphs on Apache Spark.

The library reads raw link files (or any DataFrame of lines), cleans them into
edges, builds adjacency lists and out-degrees, and scores every node with one
PageRank-style step in which each source splits a fixed mass evenly over its
links, using exact 20-place decimal arithmetic with truncation.

Layout:
    sources/    readers and writers: line tables, text folders, adjacency and
                amount text, committed output folders
    functions/  column expressions: exact unit arithmetic, score text format,
                line and path predicates
    operators/  DataFrame -> DataFrame building blocks (edges, degrees,
                scoring, ordering, profiling, amounts, iteration, sketches,
                incremental merges)
    plans/      whole jobs over a folder of tables, the command-line run
    streaming/  Structured Streaming jobs over arriving link and amount files
"""

__version__ = "0.1.0"
