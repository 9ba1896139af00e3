"""loanlens: loan-risk analytics on retail-bank tables, built on Spark DataFrames.

The package turns account, client, district, card, transaction and loan tables into
per-loan feature tables and descriptive reports, prepares training sets (holdout split,
rebalancing, feature selection, scaling), trains and evaluates classifiers, scores new
loans, and segments loans with k-means, k-medoids and density clustering.

Layout:
    sources/    typed readers and writers for the bank tables
    functions/  column expressions (dates, region codes, seeded hash draws, distances)
    operators/  generic DataFrame operators (ranking, sampling, neighbours, metrics,
                regression, models, clustering)
    plans/      the bank jobs composed from the operators; each job takes
                (spark, data_dir) and returns a DataFrame
    streaming/  incremental upkeep of per-account features
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
