"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface and the job that
applies it to a folder of tables. Text work runs in Arrow batches with numpy
(`words` splits and hashes whole batches at once); grouping, joining and
sorting are left to Spark.
"""
