"""Jobs that prepare text corpora for language-model training.

Every module holds one operator on a table of documents, pages or conversations and
the job ``job(spark, data_dir)`` that applies it to the stored table.
"""
