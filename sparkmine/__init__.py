"""sparkmine: data-mining jobs on Spark DataFrames.

Keyed averages over dirty text records, frequent items, pairs and itemsets
(PCY, Apriori, SON), UV factorization of rating matrices and spectral
partitioning of graphs, each written as a lazy DataFrame plan.
"""

__version__ = "0.1.0"
