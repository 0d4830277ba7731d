"""cohortlens: gene-expression cohort analytics on Spark DataFrames.

Raw study inputs (per-study parsing rules, SOFT sample records and decoded
workbook cells) become a labelled baseline cohort, and the cohort becomes
quality counts, group statistics, differential gene rankings, distribution
summaries, heatmap matrices and principal components.
"""

__version__ = "0.1.0"
