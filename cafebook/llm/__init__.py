"""Preparing text collections for training language models.

Every operator takes a DataFrame of documents (`doc_id bigint, text string`,
any further columns) and returns a DataFrame. The functions `..._table`
take `(spark, root)`, read `<root>/documents.parquet` and the tables they need
beside it, and run one operator over the whole table with the settings used in
production.

Heavy per-text work runs in Arrow batches on numpy arrays (`batches`,
`wordhash`); grouping, joining and sorting are Spark's.
"""
