"""Jobs that prepare text, page and vector tables for language-model training.

Each module holds one operator on DataFrames and one ``run_...`` function that applies it to a
folder of tables with production settings. Work tables go under ``spark.checkpoint.dir``.
"""
