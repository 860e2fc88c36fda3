"""Preparing text corpora for language-model training: token counts,
deduplication, decontamination, quality selection, scoring, privacy, packing
and binary output.

Every operator takes DataFrames and column names and returns a DataFrame; the
function beside it of ``(spark, data_dir)`` runs it over the tables of a
folder.  Python code runs on Arrow batches inside Spark tasks; a batch is cut
into slices of a few megabytes, so memory does not depend on the input.
"""
